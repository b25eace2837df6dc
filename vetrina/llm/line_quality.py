"""Cleaning texts line by line, and rejecting those that lose too much.

Each line is judged first, on its own: lines that are short or full of boilerplate phrases, rows of
menu entries or menus with an entry a line, and lines whose words are mostly followed by signs are removed.  A text is rejected if what is removed is
more than a set share of it, or if the whole text is too short or repeats itself too much.

Null texts count as empty and are rejected.  Repeated texts get equal verdicts, extra columns are
passed on, and an empty table gives an empty table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetrina.llm.tables import with_names_apart
from vetrina.sources.tables import read_table

BLANKS = " \t\n\u000b\f\r"
WORD = "[^\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Phrases of lines that belong to a page, not to its text.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "uses cookies",
    "enable javascript", "lorem ipsum", "click here", "read more", "sign up", "log in", "subscribe to",
    "powered by", "copyright ©", "is licensed under", "licensed under cc", "released under the")

#: A line with a phrase is removed if it has at most so many words, or if phrases are this share of it.
SHORT_LINE, BOILERPLATE_SHARE = 20, 0.2

#: So many of these signs between entries make a line a menu.
MENU_SIGNS, MENU_ENDS = "|»›•", 3

#: Lines of at most so many words that don't end like a sentence; so many of them in a row are a menu.
ENTRY_WORDS, ENTRIES = 4, 4
SENTENCE_END = ".!?…:;,。！？；：،؟।\"'”’»)]"

#: Signs after words, per word of a line, from which on the line is no prose.
SIGNS_PER_WORD = 0.7
SIGNS = "!?#*$%&|<>=~^_{}"

#: The share of a text that may be removed, and the limits for whole texts.
MOST_REMOVED = 0.5
LEAST_WORDS = 50
MOST_REPEATED = 0.5


def count_of(text: Column, signs: str) -> Column:
    """How many characters of a text are among ``signs``."""
    return F.char_length(text) - F.char_length(F.translate(text, signs, ""))


def removed(line: Column) -> Column:
    """Whether a line fails a rule.  Lines without a word are kept: they only part paragraphs."""
    lowered = F.lower(line)
    held = F.lit(False)
    for phrase in BOILERPLATE:
        held = held | lowered.contains(phrase)
    pattern = F.lit(r"(?<![\p{L}\p{N}])(?:" + "|".join(BOILERPLATE) + r")(?:(?<=©)|(?![\p{L}\p{N}]))")
    phrases = F.regexp_extract_all(lowered, pattern, F.lit(0))
    signs = count_of(line, SIGNS)
    words = count_of(line, " ") + 1
    boilerplate = (F.size(phrases) > 0) & (
        (words <= SHORT_LINE) | (F.char_length(F.array_join(phrases, "")) >= BOILERPLATE_SHARE * F.char_length(line)))
    return (held & boilerplate) | (count_of(line, MENU_SIGNS) >= MENU_ENDS) | (signs > words * SIGNS_PER_WORD)


def menu_starts(lines: Column) -> Column:
    """For each line, whether it and the next ones are entries of a menu, whatever the language."""
    def entry(line: Column) -> Column:
        trimmed = F.trim(F.translate(line, BLANKS, " " * len(BLANKS)))
        return (trimmed != "") & (count_of(trimmed, " ") < ENTRY_WORDS) & ~F.lit(SENTENCE_END).contains(F.right(trimmed, F.lit(1)))

    def starts(entries: Column) -> Column:
        return F.transform(entries, lambda own, i: reduce(
            lambda all_before, n: all_before & F.coalesce(F.get(entries, i + n), F.lit(False)), range(1, ENTRIES), own))

    return bound(F.transform(lines, entry), starts)


def kept_lines(lines: Column) -> Column:
    """The lines that fail no rule."""
    def in_menu(starts: Column, at: Column) -> Column:
        return F.exists(F.sequence(F.greatest(at - (ENTRIES - 1), F.lit(0)), at), lambda start: F.get(starts, start))

    return bound(menu_starts(lines), lambda starts: F.filter(
        lines, lambda line, i: ~removed(line) & ~(F.exists(starts, lambda start: start) & in_menu(starts, i))))


def repeated_words(hashes: str) -> Column:
    """Words inside three-word windows that occur twice or more, from the hashes of a text's words.

    Sorting the windows by content brings equal ones together; the places of those that have an
    equal neighbour, sorted again, give the number of words that they cover.
    """
    words = F.col(hashes)
    windows = F.sort_array(F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda first, i: F.struct(
        F.xxhash64(first, F.get(words, i + 1), F.get(words, i + 2)).alias("window"), i.alias("at"))))

    def places(sorted_windows: Column) -> Column:
        return F.sort_array(F.transform(F.filter(sorted_windows, lambda w, i: (
            (w["window"] == F.get(sorted_windows, i - 1)["window"]) | (w["window"] == F.get(sorted_windows, i + 1)["window"]))),
            lambda w: w["at"]))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda place, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - place, F.lit(3)))),
                           F.lit(0), lambda total, width: total + width)

    return bound(bound(windows, places), covered)


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def clean_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with their measures, ``cleaned_text`` and the verdict ``kept``."""
    return with_names_apart(docs, ["text"], with_verdicts, [
        "word_chars", "n_symbols", "n_words", "n_repeat_words", "n_dup_lines", "cleaned_text", "base_failed", "kept"])


def with_verdicts(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    measured = docs.withColumns({
        "word_hashes": F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word)),
        "lines": F.split(text, "\n"),
        "word_chars": F.char_length(F.translate(text, BLANKS, "")).cast("bigint"),
        "n_symbols": count_of(text, SYMBOLS).cast("bigint")})
    filled = F.filter("lines", lambda line: F.char_length(F.translate(line, BLANKS, "")) > 0)
    judged = measured.withColumns({
        "n_words": F.size("word_hashes").cast("bigint"),
        "n_repeat_words": repeated_words("word_hashes").cast("bigint"),
        "n_dup_lines": bound(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
        "kept_lines": kept_lines(F.col("lines"))})
    cleaned = judged.withColumn("cleaned_text", F.array_join("kept_lines", "\n"))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    enough = F.char_length("cleaned_text") >= (1 - MOST_REMOVED) * F.char_length(text)
    return cleaned.withColumn("base_failed", failed).withColumn("kept", ~failed & enough).drop(
        "word_hashes", "lines", "kept_lines")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    return clean_documents(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
