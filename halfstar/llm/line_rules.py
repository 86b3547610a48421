"""Line-level quality filtering: remove lines that fail a rule and reject documents that lose too much text.

A rule maps a line column to a boolean column, so rules run in the JVM and callers can add their own. Rules are not
applied to blank lines.
"""

from collections import Counter
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode_outer,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from halfstar.llm.corpus import Corpus, per_text
from halfstar.llm.words import WHITESPACE

Rule = Callable[[Column], Column]

# Characters that are rare in prose.
SYMBOLS = "#*$%&|<>"
# Notices that sites repeat on every page.
BOILERPLATE_PHRASES = (
    "accept (all )?cookies",
    "all rights reserved",
    "cookie (policy|settings)",
    "enable javascript",
    "javascript is (disabled|required)",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms (of use|of service|and conditions)",
    "uses? cookies",
)
# Common link and button labels.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "click here",
    "contact( us)?",
    "home",
    "(log|sign) ?(in|out|up)",
    "menu",
    "(next|previous)( page)?",
    "read more",
    "search",
    "share( this)?",
    "skip to (main )?content",
)
MENU_SEPARATOR = " [|>»›•·] "
SENTENCE_END_PATTERN = r"""[.!?:;…。！？؟।]["'”’»«)\]]*\s*$"""
NOTICE_CHARS = 200
FRAGMENT_CHARS = 60
MENU_ENTRY_CHARS = 25
MAX_NOISE_RATIO = 0.1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def is_navigation(line: Column) -> Column:
    """Flag standalone link labels and menus of three or more short, delimited entries."""
    num_entries = regexp_count(line, lit(MENU_SEPARATOR)) + 1
    is_label = (length(line) < FRAGMENT_CHARS) & line.rlike(
        rf"(?iU)^\W*({'|'.join(NAVIGATION_LABELS)})\W*$"
    )
    return is_label | (num_entries >= greatest(lit(3), length(line) / MENU_ENTRY_CHARS))


def is_boilerplate(line: Column) -> Column:
    """Flag short lines containing a boilerplate phrase. Longer paragraphs that mention one are not flagged."""
    return (length(line) <= NOTICE_CHARS) & line.rlike(
        rf"(?i)\b({'|'.join(BOILERPLATE_PHRASES)})\b"
    )


def is_badly_punctuated(line: Column) -> Column:
    """Flag short lines without terminal punctuation, and lines with a high ratio of symbols or runs of ! and ?."""
    noise_chars = length(line) - length(
        regexp_replace(line, f"[{SYMBOLS}]+|[!?]{{2,}}", "")
    )
    is_fragment = (length(line) < FRAGMENT_CHARS) & ~line.rlike(SENTENCE_END_PATTERN)
    return is_fragment | (noise_chars > MAX_NOISE_RATIO * length(line))


LINE_RULES: Mapping[str, Rule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


def clean_lines(
    docs: DataFrame,
    text: str = "text",
    rules: Mapping[str, Rule] = LINE_RULES,
    max_loss: float = 0.3,
) -> DataFrame:
    """Remove lines that fail a rule and flag which documents to keep.

    Adds these quality metrics, computed on the original text with words split on ASCII whitespace:

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in :data:`SYMBOLS`);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    * ``base_failed``: true if the text has fewer than 50 words, or over half of them are in repeated trigrams.

    Also adds the rule results:

    * ``n_<rule>_lines``: lines removed by each rule; a line is attributed to the first rule it fails;
    * ``kept_text`` (the remaining lines) and ``lost_share`` (the fraction of characters removed);
    * ``kept``: true if ``base_failed`` is false and ``lost_share`` is at most ``max_loss``.

    A null or empty text is rejected, with zero counts and an empty ``kept_text``.
    """
    corpus = Corpus.of(docs)
    full_text = coalesce(corpus.column(text).cast("string"), lit(""))

    def apply_rules(line: Column) -> Column:
        failed_rule = when(~line.rlike(r"\S"), lit(None).cast("string"))
        for name, rule in rules.items():
            failed_rule = failed_rule.when(rule(line), name)
        return struct(line.alias("line"), failed_rule.alias("failed"))

    def filter_by_failed_rule(rule_name: str | None) -> Column:
        return F.filter("lines", lambda result: result["failed"].eqNullSafe(rule_name))[
            "line"
        ]

    metrics_schema = ", ".join(f"{name} bigint" for name in QUALITY_METRICS)
    metrics = per_text(
        lambda texts: zip(*map(_compute_quality_metrics, texts)),
        metrics_schema,
        corpus.utf8(text),
    )
    # The one-row explode is an optimiser barrier: it stops Spark rerunning the rules per downstream column and filter.
    rule_results = explode_outer(array(transform(split(full_text, "\n"), apply_rules)))
    rows = corpus.rows.withColumn("measures", metrics).withColumn("lines", rule_results)
    rows = rows.withColumn("kept_text", array_join(filter_by_failed_rule(None), "\n"))

    num_words = col("measures.n_words")
    num_repeated = col("measures.n_repeat_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEAT_PERCENT * num_words
    )
    lost_share = (length(full_text) - length("kept_text")) / greatest(
        length(full_text), lit(1)
    )
    return corpus.result(
        rows,
        **{name: f"measures.{name}" for name in QUALITY_METRICS},
        base_failed=base_failed,
        kept=~base_failed & (lost_share <= max_loss),
        lost_share=lost_share,
        **{
            f"n_{name}_lines": size(filter_by_failed_rule(name)).cast("bigint")
            for name in rules
        },
        kept_text="kept_text",
    )


def _compute_quality_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated = {trigram for trigram, count in Counter(trigrams).items() if count > 1}
    repeat_starts = (
        [start for start, trigram in enumerate(trigrams) if trigram in repeated]
        if repeated
        else []
    )
    return (
        len(words),
        len(text.translate(None, WHITESPACE + CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS.encode())),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )
