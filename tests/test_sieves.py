from __future__ import annotations

from pyspark.sql.functions import xxhash64

from varitide.operators import sieves


def hashes(spark, count: int):
    return spark.range(count).withColumn("hash", xxhash64("id"))


def collect_passing_ids(spark, member_count: int) -> set[int]:
    hash_filter = sieves.build_hash_filter(hashes(spark, member_count), "hash")
    return {
        row.id
        for row in sieves.apply_hash_filter(
            hashes(spark, 20_000), "hash", hash_filter
        ).collect()
    }


def test_hash_filter_keeps_all_members_with_few_false_positives(spark):
    passing_ids = collect_passing_ids(spark, 3000)
    assert passing_ids >= set(range(3000)) and len(passing_ids) < 3000 + 17_000 / 40


def test_hash_filter_over_capacity_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieves, "_MOST_WORDS", 100)
    assert collect_passing_ids(spark, 3000) >= set(range(3000))


def test_empty_hash_filter_rejects_all_rows(spark):
    assert collect_passing_ids(spark, 0) == set()
