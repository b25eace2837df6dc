"""Finding and masking personal data, and the terms that give it away.

Patterns find the protected entities: e-mail and IP addresses, card and phone numbers.  All terms
of the documents that hold them are then judged by what the whole corpus says: a term whose
documents are mostly those of one entity reveals that entity even where the entity itself is
masked.  The measure is their pointwise mutual information, as a share of the information that the
entity carries.  Terms at or above a threshold are masked as well, if they meet the entity more
often than chance explains: with so many pairs of terms and entities, some meet by chance alone.

Most entities are too rare to be judged alone, so each also counts for its origin: the domain of an
e-mail address, the network of an IP address, the issuer of a card, the area of a phone number.  A
term that only tells the kind of an entity reveals nothing, as the mask names the kind too.

Null texts count as empty.  Equal texts get equal spans, extra columns are passed on, and an
empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetrina.llm.tables import sized, text_key, with_names_apart
from vetrina.operators.clusters import connected_components
from vetrina.session import materialise
from vetrina.sources.tables import read_table

#: Patterns never start inside a run that an earlier start has already failed on, so their time
#: grows with the text and not with its square.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
TERM = r"\p{L}{3,}"

#: What the entities of one origin have in common.
ORIGINS = {"email": "@.*", "ip": r"^[0-9]+\.[0-9]+\.[0-9]+\.", "card": "^(?:[0-9][ -]?){6}", "phone": r"^\+(?:[ ().-]*[0-9]){5}"}

#: Different documents in which a term must occur with an entity.
LEAST_CONTEXTS = 3

#: Keys per document by which near copies are found.
PASSAGES = 16

#: The share of an entity's information from which on a term gives it away.
DISCLOSURE = 0.8

#: The chance, over all pairs of terms and entities together, that any term is taken wrongly.
FALSE_ALARM = 0.01


def passes_luhn(number: Column) -> Column:
    digits = F.regexp_extract_all(F.reverse(number), F.lit("[0-9]"), F.lit(0))
    doubled = F.transform(digits, lambda digit, i: F.when(i % 2 == 0, digit.cast("int")).otherwise(
        digit.cast("int") * 2 - F.when(digit.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(f"^{BYTE}(?:\\.{BYTE}){{3}}$")
    if kind == "card":
        return passes_luhn(match)
    if kind == "phone":
        return F.char_length(F.regexp_replace(match, "[^0-9]", "")).between(8, 15)
    return F.lit(True)


def spans(text: Column, found: Column, pattern: Column, kind: str) -> Column:
    """Where the matches ``found`` of a pattern lie in a text: kind, start and end in code points."""
    def placed(between: Column) -> Column:
        steps = F.transform(found, lambda match, i: F.char_length(F.get(between, i)) + F.char_length(match))
        return F.get(F.transform(F.array(steps), lambda widths: F.transform(found, lambda match, i: F.struct(
            F.lit(kind).alias("kind"),
            (F.aggregate(F.slice(widths, 1, i + 1), F.lit(0), lambda a, b: a + b) - F.char_length(match)).alias("start"),
            F.aggregate(F.slice(widths, 1, i + 1), F.lit(0), lambda a, b: a + b).alias("end"),
            match.alias("value")))), F.lit(0))

    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return F.when(F.size(found) == 0, none).otherwise(
        F.get(F.transform(F.array(F.split(text, pattern, -1)), placed), F.lit(0)))


def find_entities(docs: DataFrame) -> DataFrame:
    """``docs`` with ``entities``: the spans of all valid matches, by kind and then by start."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumns({f"found_{kind}": F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for kind, pattern in PATTERNS.items()})

    def located(kind: str, pattern: str) -> Column:
        return F.filter(spans(text, F.col(f"found_{kind}"), F.lit(pattern), kind), lambda s: valid(kind, s["value"]))

    return docs.withColumn("entities", F.concat(*(located(*p) for p in PATTERNS.items()))).drop(*(f"found_{kind}" for kind in PATTERNS))


def terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def outside_addresses(text: Column) -> Column:
    """A text without its e-mail addresses, the only entities that hold words."""
    return F.when(text.contains("@"), F.regexp_replace(text, PATTERNS["email"], " @ ")).otherwise(text)


def protected(entities: Column) -> Column:
    """What the terms of a document can give away: its entities and their origins."""
    def origin(entity: Column) -> Column:
        parts = [F.when(entity["kind"] == kind, F.regexp_extract(entity["value"], pattern, 0)) for kind, pattern in ORIGINS.items()]
        return F.concat(entity["kind"], F.lit(" of "), F.regexp_replace(F.lower(F.coalesce(*parts)), "[ ()-]", ""))

    return F.array_distinct(F.concat(F.transform(entities, lambda e: F.lower(e["value"])), F.transform(entities, origin)))


def passages(words: Column) -> Column:
    """Keys of a text's runs of three words, some of which are equal in texts that differ little."""
    def smallest(runs: Column, seed: Column) -> Column:
        return F.array_min(F.transform(runs, lambda run: F.xxhash64(run, seed)))

    runs = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    return F.get(F.transform(F.array(runs), lambda found: F.transform(F.sequence(F.lit(1), F.lit(PASSAGES)), lambda seed: F.xxhash64(
        seed, smallest(found, seed), smallest(found, -seed)))), F.lit(0))


def log_chance(met: Column, trials: Column, share: Column) -> Column:
    """An upper bound (Chernoff's) for the logarithm of the chance that something with a ``share`` of all
    documents turns up in ``met`` or more of ``trials`` contexts."""
    part = met / trials
    missed = F.when(part < 1, (1 - part) * F.log((1 - part) / (1 - share))).otherwise(0)
    return F.when(part > share, -trials * (part * F.log(part / share) + missed)).otherwise(0)


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """Terms that give an entity away, from ``docs`` with their ``entities``.

    Copies and near copies of a document are one context, however many there are.
    """
    text = outside_addresses(F.coalesce("text", F.lit("")))
    holding = materialise(
        docs.where(F.size("entities") > 0).select(protected(F.col("entities")).alias("entities"), terms(text).alias("terms"))
        .select("entities", F.array_distinct("terms").alias("terms"), passages(F.col("terms")).alias("passages"))
        .withColumn("row", F.monotonically_increasing_id()), "terms_with_entities")
    each = holding.select("row", F.explode("entities").alias("entity"))
    entities = materialise(each.groupBy("entity").agg(F.count("*").alias("entity_count")).where(
        F.col("entity_count") >= LEAST_CONTEXTS), "entity_counts")
    each = materialise(each.join(sized(entities.select("entity")), "entity"), "repeated_entities")
    rows = each.select("row").distinct()
    same = holding.join(rows, "row", "left_semi").select("row", F.explode("passages").alias("key"))
    contexts = materialise(connected_components(rows, same, "row").select("row", F.col("cluster_id").alias("context")), "contexts")

    shared_terms = materialise(
        each.join(sized(contexts), "row").join(holding.select("row", "terms"), "row")
        .select("entity", "context", F.explode("terms").alias("term"))
        .groupBy("entity", "term", "context").agg(F.count("*").alias("documents"))
        .groupBy("entity", "term").agg(F.count("*").alias("contexts"), F.sum("documents").alias("together"))
        .where(F.col("contexts") >= LEAST_CONTEXTS).join(sized(entities), "entity"), "shared_terms")
    candidates = materialise(shared_terms.select("term").distinct(), "candidate_terms")
    used = materialise(
        docs.select(F.explode(F.array_distinct(terms(text))).alias("term"))
        .join(sized(candidates), "term", "left_semi").groupBy("term").agg(F.count("*").alias("term_count")), "term_counts")
    trials = each.join(sized(contexts), "row").groupBy("entity").agg(F.count_distinct("context").alias("trials"))
    pairs = entities.count() * holding.select(F.explode("terms").alias("term")).distinct().count()
    all_docs = float(max(docs.count(), 2))
    log_all = F.log(F.lit(all_docs))
    shared = F.log("together") + log_all - F.log("term_count") - F.log("entity_count")
    told = shared / F.greatest(log_all - F.log("entity_count"), F.lit(1e-9))
    chance = log_chance(F.col("contexts"), F.col("trials"), F.col("term_count") / all_docs) + F.log(F.lit(float(max(pairs, 1))))
    telling = shared_terms.join(used, "term").join(trials, "entity").where((told >= DISCLOSURE) & (chance <= F.log(F.lit(FALSE_ALARM))))
    return materialise(telling.select("term").distinct(), "disclosing_terms")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``entities`` and ``revealing``: the spans of entities, and of terms that give them away."""
    return with_names_apart(docs, ["text"], with_spans, ["entities", "revealing"])


def with_spans(docs: DataFrame) -> DataFrame:
    found = find_entities(docs)
    giving_away = disclosing_terms(found)
    text = F.coalesce("text", F.lit(""))
    holding = materialise(
        docs.select(text_key(text).alias("text_key"), F.explode(F.array_distinct(terms(text))).alias("term"))
        .join(sized(giving_away), "term", "left_semi").groupBy("text_key").agg(F.collect_set("term").alias("held_terms")), "texts_with_terms")
    joined = found.withColumn("text_key", text_key(text)).join(sized(holding), "text_key", "left")

    def of_term(term: Column) -> Column:
        pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})"), term, F.lit(r"(?!\p{L})"))
        return spans(text, F.regexp_extract_all(text, pattern, F.lit(0)), pattern, "term")

    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    revealing = F.when(F.col("held_terms").isNull(), none).otherwise(F.array_sort(F.flatten(F.transform("held_terms", of_term)), by_start))
    return joined.withColumn("revealing", revealing).drop("text_key", "held_terms")


def by_start(a: Column, b: Column) -> Column:
    return a["start"] - b["start"]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each entity in ``text`` replaced by its kind, and each revealing term by ``[term]``."""
    return with_names_apart(docs, ["text"], with_masks)


def with_masks(docs: DataFrame) -> DataFrame:
    found = with_spans(docs)
    ordered = F.array_sort(F.concat("entities", "revealing"), by_start)
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    masked = F.aggregate(ordered, start, lambda done, span: F.when(span["start"] < done["at"], done).otherwise(F.struct(
        F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"]),
                 F.lit("["), span["kind"], F.lit("]")).alias("text"), span["end"].alias("at"))),
        lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.char_length("text"))))
    return found.withColumn("text", F.when(F.size(ordered) > 0, masked).otherwise(F.col("text")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(column: str | Column) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed("entities"), 256).alias("base_sha256"),
                        listed(F.concat("entities", "revealing")).alias("spans"))
