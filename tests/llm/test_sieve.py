from pyspark.sql import functions as F

from clinigrid.llm.sieve import passes, sieve_of


def test_hashes_put_in_always_pass(spark):
    hashes = spark.range(-500, 500).select(F.xxhash64("id").alias("h"))
    own, other = hashes, spark.range(1_000, 3_000).select(F.xxhash64("id").alias("h"))
    for bits, most in (1 << 20, 20), (64, 2_000):  # a full sieve lets everything pass
        sieve = sieve_of(own, "h", bits)
        assert own.filter(passes(sieve, F.col("h"))).count() == 1_000
        assert other.filter(passes(sieve, F.col("h"))).count() <= most
    assert other.filter(passes(sieve_of(own.limit(0), "h"), F.col("h"))).count() == 0
