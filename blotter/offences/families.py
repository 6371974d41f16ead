"""Group spelling variants of offence names into families.

After the initial count, only distinct names are processed, in three steps:

1. Typos: correct a rare name to a much more frequent one that is a single edit away.
2. Qualifiers: strip suffixes that follow many different offences, such as "attempted".
3. Synonyms: replace known synonyms and compare the remaining text, ignoring word order, stop words
   and inflection.

Typos and qualifiers are learned from the data. Only the synonyms are supplied.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import literal_sql
from blotter.operators.counts import sum_by_group, count_incidents
from blotter.operators.joins import join_lookup
from blotter.sources.scratch import materialize

# Maps common synonyms to their canonical offence terms.
SYNONYMS = {
    "auto theft": "motor vehicle theft",
    "car theft": "motor vehicle theft",
    "breaking and entering": "burglary",
    "dui": "driving under the influence",
    "dwi": "driving under the influence",
    "drunk driving": "driving under the influence",
    "larceny": "theft",
    "murder": "homicide",
    "narcotic": "drug",
    "shoplifting": "retail theft",
    "license": "licence",
    "offense": "offence",
}
FILLER_WORDS = ("a", "an", "and", "of", "the")

# A correction must be at least this many times as frequent as the typo it replaces.
_TYPO_RATIO = 3
# Below this length, a single edit usually gives a different word rather than a typo.
_MIN_TYPO_LENGTH = 4
# A suffix is a qualifier if it follows at least this many distinct offences.
_MIN_QUALIFIED_OFFENCES = 3


def group_offence_families(
    incidents: DataFrame, synonyms: Mapping[str, str] = SYNONYMS
) -> DataFrame:
    """Return one row per distinct non-null ``crime_name1``, with its ``incidents`` and family.

    ``family`` is the family's most frequent unqualified name and ``family_incidents`` is its total
    count. ``qualifier`` is the stripped suffix, if any. Join on ``crime_name1`` to count all
    variants of an offence under one name.
    """
    normalised_name_sql = (
        r"trim(regexp_replace(lower(crime_name1), r'[^\p{L}\p{M}\p{N}]+', ' '))"
    )
    names = materialize(
        count_incidents(
            incidents.filter("crime_name1 IS NOT NULL"), "crime_name1"
        ).withColumn("wording", F.expr(normalised_name_sql))
    )
    corrected = materialize(
        _correct_typos(sum_by_group(names, ["wording"], "incidents"))
    )
    keyed = materialize(_with_family_key(_split_qualifiers(corrected), synonyms))
    families = (
        sum_by_group(keyed, ["family_key", "offence"], "incidents")
        .groupBy("family_key")
        .agg(
            F.expr("min_by(offence, struct(-incidents, offence)) AS family"),
            F.expr("sum(incidents) AS family_incidents"),
        )
    )
    names_with_keys = join_lookup(
        names, keyed.select("wording", "qualifier", "family_key"), ["wording"]
    )
    return join_lookup(names_with_keys, families, ["family_key"]).select(
        "crime_name1", "incidents", "family", "qualifier", "family_incidents"
    )


def _correct_typos(name_counts: DataFrame) -> DataFrame:
    """Add ``spelling``, the most likely correct spelling of ``wording``.

    Uses symmetric delete matching: two strings one edit apart (a character inserted, deleted,
    substituted or moved) are equal after deleting at most one character from each. Only the most
    frequent name per deletion variant is kept as a target, which avoids pairwise comparisons.
    """
    variants = name_counts.withColumn(
        "letters", F.expr("replace(wording, ' ', '')")
    ).selectExpr(
        "wording",
        "incidents",
        """explode(array_distinct(transform(sequence(0, length(letters)),
            i -> xxhash64(left(letters, i) || substr(letters, i + 2))))) AS variant""",
    )
    targets = (
        variants.filter(
            f"incidents >= {_TYPO_RATIO} AND length(wording) >= {_MIN_TYPO_LENGTH}"
        )
        .groupBy("variant")
        .agg(F.expr("max(struct(incidents, wording)) AS target"))
    )
    is_typo_sql = f"max(target).incidents >= {_TYPO_RATIO} * incidents"
    return (
        variants.join(targets.hint("merge"), "variant", "left")
        .groupBy("wording", "incidents")
        .agg(F.expr(f"IF({is_typo_sql}, max(target).wording, wording) AS spelling"))
    )


def _split_qualifiers(corrected: DataFrame) -> DataFrame:
    """Split ``spelling`` into ``offence`` and a nullable ``qualifier``."""
    spellings = sum_by_group(corrected, ["spelling"], "incidents")
    candidate_splits = (
        spellings.filter("contains(spelling, ' ')")
        .selectExpr(
            "*", "explode(sequence(1, size(split(spelling, ' ')) - 1)) AS words"
        )
        .selectExpr(
            "spelling", "incidents", "substring_index(spelling, ' ', words) AS offence"
        )
        .withColumn("qualifier", F.expr("substr(spelling, length(offence) + 2)"))
    )
    base_offences = spellings.selectExpr(
        "spelling AS offence", "incidents AS plain_incidents"
    )
    qualifiers = (
        join_lookup(candidate_splits, base_offences, ["offence"])
        .filter("plain_incidents >= incidents")
        .groupBy("qualifier")
        .count()
        .filter(f"count >= {_MIN_QUALIFIED_OFFENCES}")
    )
    longest_suffix_splits = (
        join_lookup(
            candidate_splits, materialize(qualifiers), ["qualifier"], "left_semi"
        )
        .groupBy("spelling")
        .agg(F.expr("min_by(struct(offence, qualifier), length(offence)) AS cut"))
    )
    return corrected.join(longest_suffix_splits, "spelling", "left").selectExpr(
        "wording",
        "incidents",
        "coalesce(cut.offence, spelling) AS offence",
        "cut.qualifier",
    )


def _with_family_key(names: DataFrame, synonyms: Mapping[str, str]) -> DataFrame:
    """Correct typos exposed by stripping qualifiers, and add the sorted stems as ``family_key``."""
    names = materialize(names)
    offences = sum_by_group(names, ["offence"], "incidents").withColumnRenamed(
        "offence", "wording"
    )
    corrections = _correct_typos(offences).selectExpr("wording AS offence", "spelling")
    text_sql = "' ' || spelling || ' '"
    for term, canonical in synonyms.items():
        text_sql = f"replace({text_sql}, {literal_sql(f' {term} ')}, {literal_sql(f' {canonical} ')})"
    stop_words_sql = ", ".join(map(literal_sql, ("", *FILLER_WORDS)))
    stems_sql = rf"""transform(array_except(split({text_sql}, ' '), array({stop_words_sql})),
        word -> regexp_replace(word, r'(?<=.{{4}})(ing|ed|(?<!s)s)\z', ''))"""
    return names.join(corrections, "offence").selectExpr(
        "wording",
        "incidents",
        "qualifier",
        "spelling AS offence",
        f"array_join(array_sort({stems_sql}), ' ') AS family_key",
    )
