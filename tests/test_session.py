from cardwatch.session import ROWS_IN_PART, fit_session


def test_partitions_grow_with_the_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.files.maxPartitionBytes", "3m")
    fit_session(session, 5 * ROWS_IN_PART)
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    fit_session(session, 50 * ROWS_IN_PART)
    assert session.conf.get("spark.sql.shuffle.partitions") == "50"
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "3m"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"


def test_large_parts_are_made_smaller(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64MB")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", str(1 << 20))
    fit_session(session, 1)
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"
    assert session.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes") == str(1 << 20)
