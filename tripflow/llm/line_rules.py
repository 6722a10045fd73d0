"""Quality rules that look at lines first, then at what is left of the document.

Lines that are navigation, boilerplate or mostly signs are taken out; a document that loses
too much of its text that way, is very short, or repeats itself is rejected. Everything is
computed within the row by SQL functions: no shuffle, and a long text costs linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
SIGNS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A document that keeps less than this share of its words' characters is rejected.
MIN_KEPT_PERCENT = 50

BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|accept (all )?cookies"
    r"|enable javascript|click here|subscribe to our|sign up for|lorem ipsum)\b"
)
#: A line is boilerplate if such phrases are this share of its words.
MIN_BOILERPLATE_PERCENT = 20
NAVIGATION = r"^\s*(home|menu|login|log in|sign in|next|previous|back|share|search|contact)\s*$"


def let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def text_chars(text: Column) -> Column:
    return F.length(F.regexp_replace(text, SPACE, ""))


def repeated_words(words: Column) -> Column:
    """Words within eight-word windows that occur twice or more, the first time included."""
    windows = F.transform(
        F.when(F.size(words) > WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))),
        lambda i: F.xxhash64(F.slice(words, i, WINDOW)),
    )

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(placed, lambda p: F.array_sort(F.transform(
            F.filter(
                F.transform(p, lambda x, i: F.struct(
                    x["i"].alias("i"),
                    (F.coalesce(F.get(p, i - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False))).alias("twice"),
                )),
                lambda x: x["twice"],
            ),
            lambda x: x["i"],
        )))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda s, i: F.struct(
                (s["n"] + i + WINDOW - F.greatest(s["end"], i)).alias("n"),
                (i + WINDOW).alias("end"),
            ),
            lambda s: s["n"],
        )

    return F.coalesce(
        let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))),
        F.lit(0),
    )


def bad_line(line: Column) -> Column:
    """Whether a line is boilerplate in good part, navigation, or words joined or ended by signs.

    A long line, such as a whole page without line breaks, stays when it only mentions a phrase.
    """
    n_words = F.greatest(F.size(words_of(line)), F.lit(1))
    signs = F.length(line) - F.length(F.translate(line, SIGNS, ""))
    phrases = F.array_join(F.regexp_extract_all(line, F.lit(BOILERPLATE), F.lit(0)), " ")
    return (
        (line.rlike(BOILERPLATE) & (100 * F.size(words_of(phrases)) >= MIN_BOILERPLATE_PERCENT * n_words))
        | F.lower(line).rlike(NAVIGATION)
        | (signs * 3 > n_words)
        | (F.length(line) - F.length(F.translate(line, "!", "")) > n_words)
    )


def measure_lines(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with the struct column ``into``: counts, the cleaned text and the verdict.

    A null text has no words, like an empty one, and is rejected. A column already named
    ``into`` is replaced; all other columns and repeated rows stay.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(whole, "\n")
    with_words = F.filter(lines, lambda x: x.rlike(WORD))
    counts = F.struct(
        F.transform(F.array(words_of(whole)), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ))[0].alias("words"),
        text_chars(whole).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(F.translate(whole, SIGNS, ""))).cast("long").alias("n_symbols"),
        let(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"),
        F.array_join(F.filter(lines, lambda x: ~bad_line(x)), "\n").alias("cleaned"),
    )

    def verdict(c: Column) -> Column:
        n, repeated = c["words"]["n_words"], c["words"]["n_repeat_words"]
        failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
        enough = 100 * text_chars(c["cleaned"]) >= MIN_KEPT_PERCENT * c["word_chars"]
        return F.struct(
            n.alias("n_words"), c["word_chars"].alias("word_chars"),
            c["n_symbols"].alias("n_symbols"), c["n_dup_lines"].alias("n_dup_lines"),
            repeated.alias("n_repeat_words"), failed.alias("base_failed"),
            (~failed & enough).alias("kept"), c["cleaned"].alias("cleaned"),
        )

    return docs.withColumn(into, let(counts, verdict))
