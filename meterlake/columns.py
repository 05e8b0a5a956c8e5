"""Column names and schemas shared by all jobs."""

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PICKUP_ZONE = "pulocationid"
DROPOFF_ZONE = "dolocationid"
ROUTE = (PICKUP_ZONE, DROPOFF_ZONE)

# Composite key of a record's source file. File names are not unique across date partitions.
FILE_KEY = ("source_date", "source_file")

# The charge columns that the meter sums into total_amount.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# The date of the bronze partition a row was read from, and the fact table's partition column.
LOAD_DATE = "load_date"

# Columns that the fact table adds to a trip record.
TRIP_ID = "tripid"
PICKUP_MINUTE = "tpep_pickup_datetime_minute"
DROPOFF_MINUTE = "tpep_dropoff_datetime_minute"

ZONE_ID = "locationid"
ZONE_ATTRIBUTES = ("borough", "zone_name", "service_zone")

TRIP_SCHEMA = """
    source_date DATE, source_file STRING, vendorid BIGINT,
    tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ,
    passenger_count DOUBLE, trip_distance DOUBLE, ratecodeid DOUBLE, store_and_fwd_flag STRING,
    pulocationid BIGINT, dolocationid BIGINT, payment_type BIGINT,
    fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE,
    improvement_surcharge DOUBLE, congestion_surcharge DOUBLE, airport_fee DOUBLE,
    total_amount DOUBLE
"""

# Schema of the bank customer files, with columns in header order.
CUSTOMER_SCHEMA = """
    customer_ref BIGINT, surname STRING, credit_score INT, home_region STRING, age INT,
    tenure_years INT, balance DECIMAL(14,2), product_count INT, is_active BOOLEAN,
    salary DECIMAL(14,2), joined_on DATE, exited INT
"""
