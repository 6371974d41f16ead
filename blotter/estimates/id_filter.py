"""A blocked Bloom filter of stored incident ids, kept as a table to scale beyond one machine.

An id sets a few bits within one 64-bit word (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007). Building the filter is then a ``bit_or`` by word, and probing
it is a join on the word index. At 2 bytes per stored row, the false positive rate is about 0.4%.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cleaning.incidents import HAS_ID

_IDS_PER_WORD = 4
_BITS_PER_ID = 6
_WORDS_PER_PAGE = 4_096


def build_id_filter(stored_df: DataFrame) -> DataFrame:
    """Build the filter as rows of ``page`` and a ``words`` array, to save for later deliveries."""
    ids_df = stored_df.select("incident_id").filter("incident_id IS NOT NULL")
    num_words = ids_df.count() // _IDS_PER_WORD + 1
    zero_words_df = stored_df.sparkSession.range(num_words).selectExpr(
        "id AS word_no", "0L AS bits"
    )
    return (
        ids_df.selectExpr(*_place(num_words))
        .unionByName(zero_words_df)
        .groupBy("word_no")
        .agg(F.expr("bit_or(bits) AS bits"))
        .groupBy(F.expr(f"word_no DIV {_WORDS_PER_PAGE} AS page"))
        .agg(F.expr("sort_array(collect_list(struct(word_no, bits))).bits AS words"))
    )


def probe_id_filter(raw_df: DataFrame, bloom_filter_df: DataFrame) -> DataFrame:
    """Return each incoming id with ``input_rows`` and ``maybe_stored`` (false: definitely new)."""
    num_words = bloom_filter_df.selectExpr("sum(size(words))").first()[0]
    words_df = bloom_filter_df.selectExpr(
        "page", "posexplode(words) AS (offset, word)"
    ).selectExpr(f"page * {_WORDS_PER_PAGE} + offset AS word_no", "word")
    return (
        raw_df.filter(HAS_ID)
        .groupBy("incident_id")
        .agg(F.expr("count(*) AS input_rows"))
        .selectExpr("*", *_place(num_words))
        .join(words_df, "word_no", "left")
        .selectExpr("incident_id", "input_rows", "word & bits = bits AS maybe_stored")
    )


def _place(num_words: int) -> list[str]:
    """Return SQL expressions for an id's word index and bitmask, from two independent hashes."""
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64('bits', incident_id), {6 * i}) & 63))"
        for i in range(_BITS_PER_ID)
    )
    return [
        f"pmod(xxhash64(incident_id), {num_words}) AS word_no",
        f"{bitmask_sql} AS bits",
    ]
