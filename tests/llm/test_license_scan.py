import random
import re

from meterlake.llm.license_notices import NOTICES
from meterlake.llm.license_scan import LicenseIndex, scan_licenses
from tests.llm.texts import EDGE_CASE_TEXTS, collect, documents, generate_text


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_detects_each_notice_at_any_offset_without_matching_similar_licenses():
    index = LicenseIndex()
    for license_id, notice in NOTICES:
        for offset in range(0, 70, 3):
            text = f"😀ß {generate_text(offset)} {notice.upper()}. {generate_text(10)}"
            [(matched_id, containment, start, end)] = index.scan(text)
            assert (matched_id, containment, text[start:end]) == (
                license_id,
                1.0,
                notice.upper(),
            )


def test_edited_notices_match_exactly_when_containment_meets_threshold():
    rng, outcomes = random.Random(0), set()
    notices = {f"invented-{n}": generate_text(n, seed=n) for n in (12, 21, 37, 69, 140)}
    index = LicenseIndex(list(notices.items()))
    for _ in range(400):
        license_id = rng.choice(list(notices))
        original = notices[license_id].split()
        edited = [word if rng.random() > 0.04 else "changed" for word in original]
        containment = len(shingles(edited) & shingles(original)) / len(
            shingles(original)
        )
        matches = index.scan(" ".join(["filler"] * rng.randrange(300) + edited))
        assert [match[:2] for match in matches] == [(license_id, containment)] * (
            containment >= 0.8
        )
        outcomes.add((containment >= 0.8, containment == 1))
    assert len(outcomes) == 3


def test_lower_false_negative_rate_requires_more_lsh_bands():
    loose_tables, strict_tables = (
        LicenseIndex(max_miss_chance=miss_rate).tables for miss_rate in (1e-2, 1e-6)
    )
    assert all(
        2.9 < strict.n_bands / loose.n_bands <= 3
        for loose, strict in zip(loose_tables, strict_tables)
    )


def test_lists_licenses_per_document_and_none_for_edge_case_texts(spark):
    multi_license_text = (
        f"Released under the MIT License.\n{generate_text(30_000)}"
        + "\nAll rights reserved." * 2
    )
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [(1, multi_license_text)] * 2
    scanned_rows = collect(scan_licenses(documents(spark, rows)))
    assert len(scanned_rows) == len(rows)
    for row in scanned_rows:
        matched_texts = [
            row["text"][match["start"] : match["end"]]
            for match in row["license_matches"]
        ]
        assert matched_texts == re.findall(
            "Released.*License|All rights reserved", row["text"] or ""
        )
        assert row["licenses"] == ["LicenseRef-All-Rights-Reserved", "MIT"] * bool(
            matched_texts
        )
    assert (
        collect(scan_licenses(documents(spark, []), LicenseIndex([("blank", " ")])))
        == []
    )
