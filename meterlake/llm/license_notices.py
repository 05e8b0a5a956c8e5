"""Standard notice texts for common licenses, by SPDX identifier."""

_GNU_NAMES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_GNU_NOTICE_TEMPLATES = (
    "licensed under the GNU {name}, version {version}",
    "you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) "
    "any later version",
)

_CC_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_NOTICE_TEMPLATES = (
    "licensed under CC {code} 4.0",
    "licensed under a Creative Commons {name} 4.0 International License",
)

# (license id, notice text) pairs. Matching ignores case and punctuation.
NOTICES = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("MIT", "released under the MIT License"),
    ("MIT", "licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of "
        "the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *(
        (license_id, template.format(name=name, version=version))
        for license_id, (name, version) in _GNU_NAMES.items()
        for template in _GNU_NOTICE_TEMPLATES
    ),
    *(
        (f"CC-{code}-4.0", template.format(code=code, name=name))
        for code, name in _CC_NAMES.items()
        for template in _CC_NOTICE_TEMPLATES
    ),
)
