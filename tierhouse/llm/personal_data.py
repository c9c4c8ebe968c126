"""Detect and redact PII and the terms that disclose it, using only DataFrame operations.

Regular expressions detect protected entities such as addresses and card numbers. Masking them is
not enough if the surrounding words allow re-identification. Following Sánchez and Batet (2016), a
term's *disclosure* score for an entity is their pointwise mutual information (PMI) divided by the
entity's information content, both estimated from the whole corpus. A score of 1 means the term
identifies the entity, and 0 means it carries no information about it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.measures import row_count
from tierhouse.llm.documents import evaluate_once, select_texts, filter_by_ids
from tierhouse.operators.joins import lookup
from tierhouse.session import get_shuffle_partitions
from tierhouse.sources.scratch import materialize

# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
    r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "protected", "term")

_LETTER = r"[\p{L}\p{M}]"
_SPANS = "array<struct<start: int, end: int, kind: string, replacement: string, resume: int>>"


@dataclass(frozen=True)
class Policy:
    """Redaction settings: the protected entities and the disclosure thresholds for terms.

    ``protected`` lists words or phrases to protect in addition to the pattern matches. A term
    *co-occurs* with an entity if both appear in the same document, at any distance.

    Every co-occurring pair is evaluated. Rare pairs may co-occur by chance, so the score of a pair
    found in ``n`` documents is scaled by ``n / (n + smoothing)``. With the defaults, one document
    can be enough to generalise a term, and three to remove it.

    Terms scoring at least ``remove_at`` are removed. Other terms scoring at least ``generalise_at``
    are replaced by their entry in ``broader`` (term, general), falling back to NAME or WORD. This
    applies to documents where the term co-occurs with an entity it discloses, or to all documents
    if ``everywhere`` is set.
    """

    protected: Sequence[str] = ()
    smoothing: float = 0.15
    generalise_at: float = 0.8
    remove_at: float = 0.95
    broader: DataFrame | None = None
    everywhere: bool = False


def find_personal_data(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return one row per document with its doc_id and the spans to redact, in text order.

    Each span has start and end offsets in code points (zero-based, end-exclusive), a kind from
    ``KINDS``, a replacement, and ``resume``, the maximum end offset of the preceding spans. Each
    pattern yields its leftmost non-overlapping matches, and those that fail validation are dropped.
    Spans of different kinds may overlap.

    Null or empty texts have no spans, and long texts are not truncated. Rows with a null id are
    dropped, rows with the same id count once, and empty input returns no rows.
    """
    texts = select_texts(docs)
    return _with_spans(texts.select("doc_id"), texts, policy)


def sanitise(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return the output of :func:`find_personal_data` plus ``text`` with its spans redacted."""
    texts = select_texts(docs)
    spans = F.col("spans")

    def redact(chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def redact_segment(span: Column) -> Column:
            return F.concat(
                slice_text(span["resume"], span["start"]), span["replacement"]
            )

        disjoint_spans = F.filter(spans, lambda span: span["start"] >= span["resume"])
        segments = F.transform(disjoint_spans, redact_segment)
        suffix = slice_text(F.array_max(spans["end"]), F.size(chars))
        return F.concat(F.array_join(segments, ""), suffix)

    text = F.when(
        F.size(spans) > 0, evaluate_once(F.split("text", ""), redact)
    ).otherwise(F.col("text"))
    return _with_spans(texts, texts, policy).withColumn("text", text)


def disclosures(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return the entity, term and disclosure score of every co-occurring pair."""
    texts = select_texts(docs)
    mentions = _mentions(texts, policy)
    return _disclosures(_cooccurrences(texts, mentions), texts.count(), policy)


def _with_spans(rows: DataFrame, texts: DataFrame, policy: Policy) -> DataFrame:
    mentions = _mentions(texts, policy)
    masks = mentions.withColumn("replacement", F.format_string("[%s]", F.upper("kind")))
    columns = ("doc_id", "start", "end", "kind", "replacement")
    spans = masks.select(*columns).union(
        _revealing_terms(texts, mentions, policy).select(*columns)
    )

    # Among spans with the same start, the longest sorts first and takes precedence.
    doc_window = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "kind")
    prev_end = F.max("end").over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("resume", F.coalesce(prev_end, F.lit(0)))
    # Drop term spans inside a mention, since masking the mention already covers them.
    spans = spans.filter((F.col("kind") != "term") | (F.col("end") > F.col("resume")))
    spans = spans.groupBy("doc_id")
    spans = spans.agg(
        F.sort_array(F.collect_list(F.struct(*columns[1:], "resume"))).alias("spans")
    )
    spans_or_empty = F.coalesce("spans", F.array().cast(_SPANS))
    return rows.join(spans, "doc_id", "left").withColumn("spans", spans_or_empty)


def _mentions(texts: DataFrame, policy: Policy) -> DataFrame:
    """Return one row per mention of a protected entity: doc_id, kind, start, end and entity."""
    patterns = {kind: F.lit(pattern) for kind, pattern in PATTERNS.items()}
    if policy.protected:
        phrases = sorted(map(re.escape, policy.protected), key=len, reverse=True)
        patterns["protected"] = _any_word_pattern(F.lit(phrases))
    else:
        texts = texts.filter(F.col("text").rlike("[0-9@]"))
    valid_matches = _matches(texts, patterns).filter(
        _is_valid(F.col("kind"), F.col("value"))
    )
    entity = F.concat_ws(":", "kind", F.lower("value")).alias("entity")
    return materialize(valid_matches.select("doc_id", "kind", "start", "end", entity))


def _matches(texts: DataFrame, patterns: Mapping[str, Column]) -> DataFrame:
    """Return each match's kind, start, end and value, plus all input columns except ``text``.

    Spark does not return match offsets, so they are derived from a running sum of the lengths of
    the matches and the gaps between them.
    """

    def extract_with_gaps(kind: str, pattern: Column) -> Column:
        values = F.regexp_extract_all("text", pattern, 0)
        segments = evaluate_once(
            F.split("text", pattern),
            lambda gaps: F.transform(
                values,
                lambda value, i: F.struct(
                    value.alias("value"), gaps[i].alias("before")
                ),
            ),
        )
        return F.struct(F.lit(kind).alias("kind"), segments.alias("pieces"))

    keys = texts.drop("text").columns
    end = (
        F.sum("advance")
        .over(Window.partitionBy(*keys, "kind").orderBy("number"))
        .cast("int")
    )
    return (
        texts.select(
            *keys,
            F.inline(F.array(*map(extract_with_gaps, patterns, patterns.values()))),
        )
        .select(*keys, "kind", F.posexplode("pieces").alias("number", "piece"))
        .withColumn("advance", F.length("piece.before") + F.length("piece.value"))
        .withColumn("value", F.col("piece.value"))
        .drop("piece")
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.length("value"))
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")

    def is_octet(part: Column) -> Column:
        return F.coalesce(part.try_cast("int") <= 255, F.lit(False))

    def to_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_terms = F.transform(F.split(F.reverse(digits), ""), to_luhn_term)
    passes_luhn = (
        F.aggregate(luhn_terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    )
    return (
        F.when(kind == "ip", F.forall(F.split(value, r"\."), is_octet))
        .when(kind == "card", F.when(F.length(digits).between(13, 19), passes_luhn))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _any_word_pattern(words: Column) -> Column:
    return F.format_string(
        f"(?iu)(?<!{_LETTER})(?:%s)(?!{_LETTER})", F.array_join(words, "|")
    )


def _terms(text: str) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(f"{_LETTER}+"), 0)
    return F.explode(F.array_distinct(words)).alias("term")


def _cooccurrences(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Pair each document's distinct entities with its distinct terms: doc_id, entity and term.

    ``with_entity`` and ``with_term`` are the corpus-wide document frequencies. They are joined
    first, because the entity-term join fans out the rows.
    """
    entities = materialize(mentions.select("doc_id", "entity").distinct())
    texts_with_entities = filter_by_ids(texts, entities.select("doc_id").distinct())
    terms = materialize(texts_with_entities.select("doc_id", _terms("text")))

    entity_freqs = entities.groupBy("entity").agg(row_count("with_entity"))
    term_freqs = (
        texts.select(_terms("text")).groupBy("term").agg(row_count("with_term"))
    )
    entities_with_freq = lookup(entities, entity_freqs, ["entity"], "inner")
    terms_with_freq = lookup(terms, materialize(term_freqs), ["term"], "inner")
    return lookup(
        terms_with_freq, materialize(entities_with_freq), ["doc_id"], "inner", terms
    )


def _disclosure_score(pair_count: Column, documents: int, policy: Policy) -> Column:
    """Score an entity-term pair found in ``pair_count`` documents out of ``documents`` in total."""
    information_content = F.log(F.lit(documents) / F.col("with_entity"))
    pmi = information_content + F.log(pair_count / F.col("with_term"))
    return F.try_divide(
        pmi * pair_count / (pair_count + policy.smoothing), information_content
    )


def _disclosures(meetings: DataFrame, documents: int, policy: Policy) -> DataFrame:
    pairs = meetings.groupBy("entity", "term", "with_entity", "with_term").agg(
        row_count()
    )
    disclosure = _disclosure_score(F.col("row_count"), documents, policy)
    return pairs.select("entity", "term", disclosure.alias("disclosure"))


def _candidate_cooccurrences(
    meetings: DataFrame, documents: int, policy: Policy, threshold: float
) -> DataFrame:
    """Filter co-occurrences to the pairs that could reach ``threshold``, with no false negatives.

    The score increases with a pair's co-occurrence count, which cannot exceed the smaller of its
    two document frequencies. This bound prunes common words without counting their co-occurrences.
    """
    if policy.smoothing < 0:
        return meetings  # Negative smoothing favours lower counts, so the bound does not hold.
    upper_bound = _disclosure_score(
        F.least("with_entity", "with_term"), documents, policy
    )
    return meetings.filter(upper_bound >= threshold)


def _repartition_by_document(rows: DataFrame) -> DataFrame:
    """Repartition by doc_id so that per-document windows and joins need no further shuffle."""
    # Each task sorts its words twice, so use partitions of half the usual size.
    num_partitions = 2 * get_shuffle_partitions(rows.sparkSession)
    partition_id = F.pmod(F.hash("doc_id"), F.lit(num_partitions))
    return rows.withColumn("task", partition_id).repartitionById(num_partitions, "task")


def _revealing_terms(
    texts: DataFrame, mentions: DataFrame, policy: Policy
) -> DataFrame:
    """Return the spans and replacements of the terms that reach a disclosure threshold."""
    num_docs = texts.count()
    threshold = min(policy.generalise_at, policy.remove_at)
    candidates = materialize(
        _candidate_cooccurrences(
            _cooccurrences(texts, mentions), num_docs, policy, threshold
        )
    )
    flagged = _disclosures(candidates, num_docs, policy).filter(
        F.col("disclosure") >= threshold
    )
    max_disclosure = F.max("disclosure").alias("disclosure")
    if policy.everywhere:
        doc_terms = texts.select("doc_id", _terms("text"))
        join_keys = ["term"]
        flagged = flagged.groupBy("term").agg(max_disclosure)
    else:
        doc_terms = candidates
        join_keys = ["entity", "term"]
    doc_terms = lookup(doc_terms, materialize(flagged), join_keys, "inner")
    doc_terms = materialize(doc_terms.groupBy("doc_id", "term").agg(max_disclosure))

    # Shuffle before exploding, since a whole text is much smaller than one row per word.
    affected = _repartition_by_document(
        filter_by_ids(texts, doc_terms.select("doc_id").distinct())
    )
    spans = _matches(affected, {"term": F.lit(f"{_LETTER}+")}).withColumn(
        "term", F.lower("value")
    )

    generalised = F.when(F.col("value") != F.col("term"), "[NAME]").otherwise("[WORD]")
    if policy.broader is not None:
        broader = policy.broader.groupBy(F.lower("term").alias("term"))
        doc_terms = lookup(
            doc_terms, broader.agg(F.min("general").alias("general")), ["term"]
        )
        generalised = F.coalesce("general", generalised)
    replacement = F.when(F.col("disclosure") < policy.remove_at, generalised).otherwise(
        ""
    )
    matched_spans = spans.join(
        _repartition_by_document(doc_terms), ["task", "doc_id", "term"]
    )
    return matched_spans.withColumn("replacement", replacement)
