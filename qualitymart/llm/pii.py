"""Personal data in texts, and the terms around it that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Each distinct value is a protected entity.  Removing it is not enough if the
words beside it occur with it and hardly anywhere else, so the corpus decides:
for a term t that stands near an entity e,

    disclosure(e, t) = PMI(e; t) / IC(e)

is the share of the entity's information that the term reveals.  PMI is
log2(N * n(e,t) / (n(e) * n(t))) and IC is log2(N / n(e)), where n counts the
documents with a value, a term, or both near each other.  Terms from
``GENERALISE`` on are replaced by their class, terms from ``REMOVE`` on go.
Classes come from the corpus too: a class is a word that discloses nothing and
stands near entities together with at least ``CLASS_TERMS`` terms to generalise,
so that its name fits all of them.  A term gets the narrowest of its classes,
and goes if it has none.
Every pair is judged: most entities occur in one document only, and a rare word
beside such an entity gives it away.  A term counts as near within ``CONTEXT``
characters, but what discloses an entity is replaced wherever it stands in the
documents that hold the entity.

All counts cover the whole corpus; copies count as often as they occur, so
duplicates are best removed first.  Null texts have no personal data.  Rows
are told apart by id and text, so repeated ids are fine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitymart.llm.columns import let, matches, total
from qualitymart.llm.storage import stored

#: Kinds in order, with patterns whose repetitions never back off, so that very
#: long runs cost linear time.  An e-mail address can begin where the last one
#: ended, but otherwise only where a run of its characters begins.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a kind does not occur.
MARKS = {"email": "@", "ip": ".", "phone": "+"}
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

#: Characters to either side of an entity in which terms are taken, and the
#: letters that a term has at least.
CONTEXT, TERM_LETTERS = 48, 4
GENERALISE, REMOVE = 0.85, 0.95
CLASS_TERMS = 3

#: ``label`` is what stands for the span in a sanitised text; NULL removes it.
SPANS_TYPE = "array<struct<start:bigint,end:bigint,kind:string,label:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less 9 if above 9."""

    def counted(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("long")
        return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return total(F.transform(F.sequence(F.lit(1), F.length(digits)), counted)) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(12, 19), let(_digits(value), _passes_luhn)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def entity_spans(text: Column) -> Column:
    """Structs of start, order (of the kind), end, kind and value, in order."""
    empty = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string,value:string>>")

    def of_kind(order: int, kind: str) -> Column:
        def as_span(m: Column) -> Column:
            return F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value"))

        there = text.contains(MARKS[kind]) if kind in MARKS else text.rlike("[0-9][ -]?[0-9]")
        own = F.filter(matches(text, PATTERNS[kind]), lambda m: _holds(kind, m["value"]))
        return F.when(there, F.transform(own, as_span)).otherwise(empty)

    found = [of_kind(order, kind) for order, kind in enumerate(PATTERNS)]
    return F.array_sort(F.concat(*found))


def _words(text: Column) -> Column:
    """The words that can be terms, as ``matches`` gives them."""
    return matches(text, rf"\p{{L}}{{{TERM_LETTERS},}}+")


def _terms_near(text: Column, span: Column) -> Column:
    """The terms whose whole words are within reach of a span."""
    start = F.greatest(span["start"] - CONTEXT, F.lit(0).cast("long"))

    def terms(side: Column, cut_at_start: Column, cut_at_end: Column) -> Column:
        whole = lambda m: ~(cut_at_start & (m["start"] == 0)) & ~(cut_at_end & (m["end"] == F.length(side)))
        return F.transform(F.filter(_words(side), whole), lambda m: F.lower(m["value"]))

    before = F.substring(text, (start + 1).cast("int"), (span["start"] - start).cast("int"))
    after = F.substring(text, (span["end"] + 1).cast("int"), F.lit(CONTEXT))
    return F.array_union(
        let(before, lambda s: terms(s, start > 0, F.lit(True))),
        let(after, lambda s: terms(s, F.lit(True), F.length(s) == CONTEXT)),
    )


def _document_counts(docs: DataFrame) -> DataFrame:
    """How many documents hold each term.  Words are folded one by one, as the
    lower case of some letters depends on what follows."""
    words = F.filter(F.split("text", r"\P{L}+"), lambda w: F.length(w) >= TERM_LETTERS)
    terms = F.array_distinct(F.transform(words, F.lower))
    return docs.select(F.explode(terms).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))


def _classes(near: DataFrame, telling: DataFrame) -> DataFrame:
    """(term, label) for each term to generalise that has a class.  ``near`` has one
    array of terms for each place of an entity, ``telling`` the terms that disclose one."""
    vague = telling.where("action = 'generalise'").select("term").distinct()
    beside = near.select(F.explode("near").alias("term"), "near").join(vague, "term").select("term", F.explode("near").alias("label")).distinct()
    harmless = beside.join(telling.select(F.col("term").alias("label")), "label", "left_anti")
    classes = harmless.groupBy("label").agg(F.count("*").alias("n_terms")).where(F.col("n_terms") >= CLASS_TERMS)
    return harmless.join(classes, "label").groupBy("term").agg(F.min(F.struct("n_terms", "label"))["label"].alias("label"))


def disclosures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``text_key``, the ``entities`` found
    and the ``terms`` that disclose them.

    Both are arrays of spans in order; a term's kind is ``generalise``, with its
    class as ``label``, or ``remove``.  ``text_key`` is a hash that tells apart texts with equal ids.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = docs.select(F.struct("id", F.xxhash64("text").alias("text_key")).alias("doc"), "text", entity_spans(F.col("text")).alias("found"))
    near = F.transform(
        "found", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), F.lower(s["value"]).alias("value"), _terms_near(F.col("text"), s).alias("near"))
    )
    words = F.transform(_words(F.col("text")), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lower(m["value"]).alias("term")))
    found = stored(found.select("doc", near.alias("entities"), F.when(F.size("found") > 0, words).alias("words")), "entities")

    meetings = found.select("doc", F.explode("entities").alias("e")).select("doc", "e.kind", "e.value", "e.near")
    held = meetings.select("doc", "kind", "value").distinct()
    entities = held.groupBy("kind", "value").agg(F.count("*").alias("n_entity"))
    pairs = meetings.select("doc", "kind", "value", F.explode("near").alias("term")).distinct()
    pairs = stored(pairs.groupBy("kind", "value", "term").agg(F.count("*").alias("n_both")), "meetings")

    n = F.lit(float(found.count()))
    share = F.log2(n * F.col("n_both") / (F.col("n_entity") * F.col("n_term"))) / F.log2(n / F.col("n_entity"))
    telling = (
        pairs.join(entities, ["kind", "value"])
        .join(_document_counts(docs), "term")
        .where(F.col("n_entity") < n)
        .withColumn("disclosure", share)
        .where(F.col("disclosure") >= GENERALISE)
        .select("kind", "value", "term", F.when(F.col("disclosure") >= REMOVE, "remove").otherwise("generalise").alias("action"))
    )
    telling = stored(telling, "telling-terms")
    telling = telling.join(_classes(meetings, telling), "term", "left").select(
        "kind", "value", "term", F.when(F.col("label").isNull() | (F.col("action") == "remove"), F.struct(F.lit("remove").alias("kind"), F.lit(None).cast("string").alias("label")))
        .otherwise(F.struct(F.col("action").alias("kind"), "label")).alias("action"),
    )
    # Which terms go is settled once for each document, however often they occur there.
    actions = (
        found.select("doc", F.explode(F.array_distinct("words.term")).alias("term"))
        .join(telling, "term")
        .join(held, ["doc", "kind", "value"], "left_semi")
        .groupBy("doc", "term")
        .agg(F.max("action").alias("action"))  # a term may disclose several entities; removal wins
    )
    terms = (
        found.select("doc", F.explode("words").alias("w"))
        .select("doc", "w.term", "w.start", "w.end")
        .join(actions, ["doc", "term"])
        .groupBy("doc")
        .agg(F.array_sort(F.collect_set(F.struct("start", "end", "action.kind", "action.label"))).alias("terms"))
    )
    spans = F.transform("entities", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["kind"].alias("label")))
    found = found.select("doc", "entities").join(terms, "doc", "left")
    apart = F.filter("terms", lambda t: ~F.exists("entities", lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"])))
    return found.select(
        F.col("doc.id").alias(id_col), "doc.text_key", spans.cast(SPANS_TYPE).alias("entities"), F.coalesce(apart, F.array().cast(SPANS_TYPE)).alias("terms")
    )


def _replaced(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its label in brackets, or removed.
    Of spans that overlap, the first stands for all."""

    def joined(state: Column, span: Column) -> Column:
        new = F.struct(
            F.greatest(state["end"], span["end"]).alias("end"),
            F.concat(state["kept"], F.array(F.struct(state["end"].alias("from"), span["start"].alias("to"), span["label"].alias("label")))).alias("kept"),
        )
        longer = F.struct(F.greatest(state["end"], span["end"]).alias("end"), state["kept"].alias("kept"))
        return F.when(span["start"] >= state["end"], new).otherwise(longer)

    start = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast("array<struct<from:bigint,to:bigint,label:string>>").alias("kept"))

    def written(state: Column) -> Column:
        shown = lambda label: F.coalesce(F.concat(F.lit("["), label, F.lit("]")), F.lit(""))
        pieces = F.transform(
            state["kept"], lambda p: F.concat(F.substring(text, (p["from"] + 1).cast("int"), (p["to"] - p["from"]).cast("int")), shown(p["label"]))
        )
        return F.concat(F.array_join(pieces, ""), F.substring(text, (state["end"] + 1).cast("int"), F.length(text)))

    return let(F.aggregate(spans, start, joined), written)


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and disclosing terms replaced in the text."""
    found = disclosures(docs, id_col, text_col).select(
        F.col(id_col).alias("found_id"), "text_key", F.array_sort(F.concat("entities", "terms")).alias("spans")
    )
    found = stored(found.where(F.size("spans") > 0).distinct(), "personal-data")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.col("row")[text_col]
    same = F.col("row")[id_col].eqNullSafe(found.found_id) & (F.xxhash64(text.cast("string")) == found.text_key)
    new = F.when(F.col("spans").isNull(), text).otherwise(_replaced(text, F.col("spans")))
    return rows.join(found, same, "left").select(*[(new if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
