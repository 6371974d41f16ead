"""Line-level cleaning: remove non-prose lines, then flag documents by how much text was removed.

All logic uses per-row column expressions, so there is no shuffle and lines shared by many documents
add no extra cost. Time complexity is O(n log n) per text.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.expressions import let

# In Java regexes, whitespace is the space plus the five characters from tab to carriage return.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = "[#*$%&|<>]"

# Common navigation link labels, and phrases that indicate boilerplate notices.
MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "about",
    "about us",
    "contact",
    "contact us",
    "sign in",
    "sign up",
    "log in",
    "login",
    "register",
    "next",
    "next page",
    "previous",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "share",
    "print",
)
NOTICE_PHRASES = (
    "all rights reserved",
    "©",
    "licensed under",
    "released under the",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our",
    "follow us on",
    "powered by",
    "lorem ipsum",
)

_SENTENCE_END_PATTERN = r"""[.!?…:]["'”’»)\]]*+(?:\s|\z)|[。！？؟।]"""
_REPEATED_PUNCTUATION_PATTERN = "[!?]{2,}"
_SEPARATOR_PATTERN = r"\||\s[>»›·•]\s"


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the three line rules and the maximum fraction of text removed per document."""

    max_noise_per_word: float = 0.3
    max_separators_per_word: float = 0.1
    max_notice_chars: int = 200
    menu_entries: tuple[str, ...] = MENU_ENTRIES
    notice_phrases: tuple[str, ...] = NOTICE_PHRASES
    max_lost_share: float = 0.4

    def broken_by(self, line: Column) -> Column:
        """Return the first rule that a non-blank line violates, or null if it passes.

        - ``navigation``: the line is a single menu entry or a delimited list of entries.
        - ``boilerplate``: the line is short and contains a notice phrase.
        - ``punctuation``: the line has no sentence terminator, or too many symbols and ``!!`` runs.
        """
        is_short = F.length(line) <= self.max_notice_chars
        is_menu_entry = line.rlike(
            rf"(?iu)\A\W*(?:{_build_phrase_pattern(self.menu_entries)})\W*\z"
        )
        phrases = F.lit(list(self.notice_phrases))
        is_notice = let(
            F.lower(line), lambda lowercased: F.exists(phrases, lowercased.contains)
        )
        is_menu = _exceeds_match_density(
            line, _SEPARATOR_PATTERN, self.max_separators_per_word
        )
        is_noisy = _exceeds_match_density(
            line,
            f"{SYMBOL_PATTERN}|{_REPEATED_PUNCTUATION_PATTERN}",
            self.max_noise_per_word,
        )
        return (
            F.when(is_short & is_menu_entry | is_menu, "navigation")
            .when(is_short & is_notice, "boilerplate")
            .when(~line.rlike(_SENTENCE_END_PATTERN) | is_noisy, "punctuation")
        )


def clean_lines(
    documents: DataFrame,
    rules: LineRules = LineRules(),
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Remove lines that violate the rules and flag which documents to keep.

    Each input row, including duplicates, produces one row with ``doc_id`` and these columns:

    - The metrics of the original text, as described in ``compute_text_metrics``.
    - ``base_failed``: the original text has too few words or too many repeated words.
    - ``kept``: ``base_failed`` is false and ``lost_share`` is within the limit.
    - ``lost_share``: the fraction of line characters removed with the failing lines.
    - ``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``: failures per rule.
    - ``clean_text``: the remaining lines in their original order, excluding blank lines.

    Null text is treated as empty: all its metrics are 0, and it is not kept.
    """
    text = F.coalesce("text", F.lit(""))
    base_failed = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    # Expand each struct with a generator to avoid re-evaluating it for every field.
    with_metrics = documents.select(
        "doc_id", "text", F.inline(F.array(compute_text_metrics(text)))
    )
    cleaned = with_metrics.select(
        "*", F.inline(F.array(_drop_failing_lines(text, rules)))
    )
    return cleaned.selectExpr(
        *with_metrics.drop("text").columns,
        f"{base_failed} AS base_failed",
        f"NOT ({base_failed}) AND lost_share <= {rules.max_lost_share}D AS kept",
        *cleaned.drop(*with_metrics.columns).columns,
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of text metrics, splitting words on ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by a word trigram that occurs at least twice).
    """

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                _lines(text),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    # Integers sort much faster than strings, so prefilter by hash before comparing trigram text.
    hash_and_start = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda start: F.shiftleft(F.xxhash64(*get_trigram(start)), 31) + start,
    )
    candidates = _filter_duplicates_by_key(
        hash_and_start, lambda packed: F.shiftright(packed, 31)
    )
    repeated = _filter_duplicates_by_key(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram.words
    )
    word_positions = F.transform(
        repeated, lambda trigram: F.sequence(trigram.start, trigram.start + 2)
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(F.flatten(word_positions)))
    ).otherwise(0)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key is not unique. Sorting by value must also sort by key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            prev_key = key(F.get(sorted_values, i - 1))
            next_key = key(F.get(sorted_values, i + 1))
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), keep_adjacent_duplicates)


def _drop_failing_lines(text: Column, rules: LineRules) -> Column:
    def summarise(labelled_lines: Column) -> Column:
        valid_lines = F.filter(labelled_lines, lambda line: line.broken.isNull()).text
        total_chars, valid_chars = (
            F.length(F.array_join(lines, ""))
            for lines in (labelled_lines.text, valid_lines)
        )
        removed_fraction = F.coalesce(
            F.try_divide(total_chars - valid_chars, total_chars), F.lit(0.0)
        )
        failure_counts = [
            (
                F.size(labelled_lines)
                - F.size(F.array_remove(labelled_lines.broken, rule))
            ).alias(f"n_{rule}_lines")
            for rule in ("navigation", "boilerplate", "punctuation")
        ]
        clean_text = F.array_join(valid_lines, "\n")
        return F.struct(
            removed_fraction.alias("lost_share"),
            *failure_counts,
            clean_text.alias("clean_text"),
        )

    labelled_lines = F.transform(
        _lines(text),
        lambda line: F.struct(
            line.alias("text"), rules.broken_by(line).alias("broken")
        ),
    )
    return let(labelled_lines, summarise)


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _exceeds_match_density(line: Column, pattern: str, max_per_word: float) -> Column:
    """Check whether a line has multiple matches and more than ``max_per_word`` matches per word."""
    word_count = F.regexp_count(line, F.lit(WORD_PATTERN))
    return let(
        F.regexp_count(line, F.lit(pattern)),
        lambda match_count: (match_count > 1)
        & (match_count > max_per_word * word_count),
    )


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"
