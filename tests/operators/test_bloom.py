from siftmill.operators.bloom import BLOCK_SCHEMA, BloomFilter


def test_filter_at_capacity_has_no_false_negatives_and_few_false_positives(
    spark, frame
):
    inserted_df = spark.range(50_000)
    unseen_df = spark.range(50_000, 100_000)
    empty_filter = BloomFilter("id", 50_000, frame(BLOCK_SCHEMA))
    full_filter = BloomFilter("id", 50_000, empty_filter.blocks_with(inserted_df))
    assert full_filter.unknown(inserted_df).count() == 0
    assert full_filter.unknown(unseen_df).count() > 49_950
    assert full_filter.blocks.count() * 40 < 50_000 * 4
