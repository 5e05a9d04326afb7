"""Document quality rules: a table of thresholds compiled into one projection.

Everything is a built-in expression, so the whole check runs inside the scan's stage.
A word is a maximal run of characters outside space and ``\\x09``-``\\x0D``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.session import configure

REPEAT_WINDOW = 8  # words in a run that counts as repeated when found again

# Function words of English, German, French and Spanish.
STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on",
    "or", "that", "the", "this", "to", "was", "with",
    "als", "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "ist", "mit",
    "nicht", "sich", "und", "von", "zu",
    "au", "ce", "dans", "du", "elle", "en", "est", "et", "il", "la", "le", "les", "pas", "pour",
    "qui", "sur", "un", "une",
    "con", "de", "del", "el", "es", "las", "los", "no", "para", "por", "que", "se", "su", "y",
]


# (rule, count, what it is divided by, lowest, highest).  A document passes a rule when the
# ratio lies in its range, and is kept when it passes all.
RULES = [
    ("length", "n_words", None, 20, None),
    ("word_length", "word_chars", "n_words", 2.0, 15.0),
    ("symbols", "n_symbols", "n_words", None, 0.1),
    ("marks", "n_marks", "n_words", None, 0.5),
    ("capitals", "n_capitals", "n_letters", None, 0.5),
    ("stop_words", "n_stop_words", "n_words", 0.05, None),
    ("stutter", "n_echoes", "n_words", None, 0.2),
    ("line_copies", "n_dup_lines", "n_lines", None, 0.4),
    ("repetition", "n_repeat_words", "n_words", None, 0.3),
]


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _repeated(words: Column) -> Column:
    """Words lying in a window of REPEAT_WINDOW words found twice or more in the text."""
    size = REPEAT_WINDOW
    none = F.lit(0).cast("long")

    def covered(ordered: Column) -> Column:
        last = F.size(ordered) - 1
        twins = F.filter(
            F.sequence(F.lit(0), last),
            lambda i: F.get(ordered, i)["h"].eqNullSafe(F.get(ordered, i - 1)["h"])
            | F.get(ordered, i)["h"].eqNullSafe(F.get(ordered, i + 1)["h"]),
        )
        starts = F.sort_array(F.transform(twins, lambda i: F.get(ordered, i)["at"]))
        total = F.aggregate(
            starts,
            F.struct(none.alias("n"), F.lit(-size).alias("last")),
            lambda acc, at: F.struct(
                (acc["n"] + F.least(F.lit(size), at - acc["last"])).alias("n"), at.alias("last")
            ),
        )
        return total["n"]

    def of(hashes: Column) -> Column:
        tagged = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), none).otherwise(
            _let(F.sort_array(tagged), covered)
        )

    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - (size - 1)), lambda i: F.xxhash64(F.slice(words, i, size))
    )
    return F.when(F.size(words) <= size, none).otherwise(_let(windows, of))


def _counts(content: Column) -> Column:
    """All counts of one text as a struct."""
    blank = r"[\x20\x09-\x0D]+"
    text = F.coalesce(content, F.lit(""))
    words = F.array_remove(F.split(text, blank), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    length = F.length(text).cast("long")

    def without(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")).cast("long")

    def of_words(w: Column) -> Column:
        stop = F.filter(w, lambda x: F.lower(F.rtrim(x, F.lit(".,;:!?"))).isin(STOP_WORDS))
        echoes = F.filter(w, lambda x, i: x.eqNullSafe(F.get(w, i - 1)))
        return F.struct(
            F.size(w).alias("n_words"),
            _repeated(w).alias("n_repeat_words"),
            F.size(stop).alias("n_stop_words"),
            F.size(echoes).alias("n_echoes"),
        )

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))

    return F.struct(
        _let(words, of_words).alias("words"),
        _let(lines, of_lines).alias("lines"),
        without(blank).alias("word_chars"),
        (length - without(r"[#*$%&|<>]+")).alias("n_symbols"),
        (length - without(r"\p{Lu}+")).alias("n_capitals"),
        (length - without(r"\p{L}+")).alias("n_letters"),
        F.regexp_count(text, F.lit(r"[!?#*$%&|<>]{2,}|\|")).alias("n_marks"),
    )


def judge_documents(documents: DataFrame, rules: list[tuple] = RULES) -> DataFrame:
    """Add the verdict struct ``quality`` to every row; no row or column is dropped.

    It holds the counts (long), ``failed`` (names of the rules that the text breaks) and
    ``kept``.  A NULL or empty text has zero counts; a ratio over zero counts as 0.  An input
    column that is itself named ``quality`` is replaced.
    """
    configure(documents.sparkSession)
    grouped = ["n_words", "n_repeat_words", "n_stop_words", "n_echoes"], ["n_lines", "n_dup_lines"]

    def verdict(m: Column) -> Column:
        count = {name: m["words"][name].cast("long") for name in grouped[0]}
        count |= {name: m["lines"][name].cast("long") for name in grouped[1]}
        for name in ("word_chars", "n_symbols", "n_capitals", "n_letters", "n_marks"):
            count[name] = m[name].cast("long")
        broken = []
        for name, part, whole, low, high in rules:
            value = count[part]
            if whole:
                value = F.when(count[whole] > 0, count[part] / count[whole]).otherwise(0.0)
            outside = F.lit(False)
            if low is not None:
                outside = outside | (value < low)
            if high is not None:
                outside = outside | (value > high)
            broken.append(F.when(outside, F.lit(name)))
        failed = F.array_compact(F.array(*broken))
        return F.struct(*[c.alias(n) for n, c in count.items()], failed.alias("failed"), (F.size(failed) == 0).alias("kept"))

    return documents.withColumn("quality", _let(_counts(F.col("text")), verdict))
