"""Feature extraction from offence names for linear models."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_HASHED_FEATURES = 2**15


def name_ngrams_sql(name_col: str) -> str:
    """Return SQL that extracts a name's character 4-grams, ignoring case and punctuation.

    A typo changes only a few n-grams, so misspelt and unseen names stay similar to known ones.
    """
    casefolded = f"lower(upper(coalesce({name_col}, '')))"
    words = rf"regexp_replace(' ' || {casefolded} || ' ', r'[^\p{{L}}\p{{N}}]+', ' ')"
    return f"regexp_extract_all(rpad({words}, greatest(length({words}), 4)), '(?=(....))', 1)"


def with_features(df: DataFrame, terms_sql: str) -> DataFrame:
    """Add a binary ``features`` vector by hashing the string array produced by ``terms_sql``."""
    hashing_tf = HashingTF(
        inputCol="_terms",
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(df.withColumn("_terms", F.expr(terms_sql))).drop(
        "_terms"
    )
