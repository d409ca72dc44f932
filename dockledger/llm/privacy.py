"""Redact PII and the terms that could re-identify it, without Python UDFs.

The protected entities are the e-mail addresses, IP addresses, card numbers and phone numbers in the
corpus. Masking an entity is not enough if the text retains a strongly correlated term, such as its
owner's name. Following Sánchez and Batet ("C-sanitized: a privacy model for document redaction and
sanitization", 2016), a term ``t`` discloses this fraction of the information in an entity ``c``::

    PMI(c; t) / IC(c) = log(P(c, t) / (P(c) P(t))) / -log P(c)

Probabilities are relative document frequencies, and ``P(c, t)`` counts co-occurrence anywhere in a
document. In documents that contain the entity, a term that reaches the disclosure threshold is
replaced by its generalisation, or removed if that also reaches it. Other documents are unchanged.

Results depend only on a row's text and the corpus, so duplicate rows and null ids get no special
handling. A null text has no spans and stays null.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.execution import (
    Materializer,
    broadcast_if_small,
    scratch_tables,
    written,
)
from dockledger.llm.documents import text_key
from dockledger.llm.spans import (
    collect_edits,
    apply_edits,
    let,
    matches_to_spans,
    matches,
    drop_nested_spans,
    replace_text,
)

# Regex for each identifier kind. Possessive quantifiers and lookbehinds do not affect the matches;
# they keep matching linear and avoid stack overflows on very long runs of digits or letters.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
TERM = r"[\p{L}\p{M}\p{N}]+"
REMOVED = "[REMOVED]"


def first_letters(term: Column) -> Column:
    """Generalise a term to its two-character prefix, e.g. ``94110`` to ``94*``."""
    return F.concat(F.substring(term, 1, 2), F.lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for detecting and replacing revealing terms.

    A term is masked if it discloses at least the fraction ``max_disclosure`` of an entity's
    information. Since a single co-occurrence is weak evidence, ``smoothing`` adds that many
    pseudo-documents per term, in which the entity occurs at its corpus-wide rate. ``generalise``
    maps a lowercase term to a broader one.
    """

    max_disclosure: float = 0.8
    smoothing: float = 1.0
    generalise: Callable[[Column], Column] = first_letters


def personal_data(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return ``doc_id``, PII ``spans`` and ``sanitised_text`` (null if no spans) for every row.

    Each span has a ``kind`` and code point offsets ``start`` and ``end``. Spans are sorted in
    ``KINDS`` order, then by start. Spans of different kinds may overlap.
    """
    doc_keys = documents.select("doc_id", text_key().alias("key"))
    joined = doc_keys.join(_detect_and_redact(documents, policy), "key", "left")
    return joined.select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans"), "sanitised_text"
    )


def sanitise(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Replace identifiers with tags like ``[EMAIL]`` and mask revealing terms, keeping all rows."""
    text = F.coalesce("sanitised_text", "text")
    candidates = documents.filter(_may_contain_identifier())
    masked = replace_text(
        candidates, text_key(), _detect_and_redact(documents, policy), text
    )
    return documents.filter(~_may_contain_identifier()).union(masked)


def _may_contain_identifier() -> Column:
    """Build a cheap prefilter with no false negatives, so non-matching texts skip the shuffle."""
    text = F.coalesce("text", F.lit(""))
    return text.contains("@") | text.rlike("[0-9][ ().0-9-]{6}")


def _detect_and_redact(documents: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return ``key``, ``spans`` and ``sanitised_text`` for each distinct text that has spans."""
    with scratch_tables(documents.sparkSession) as materialize:
        candidates = documents.filter(_may_contain_identifier()).groupBy("text")
        texts = materialize(
            candidates.agg(F.count("*").alias("copies")).withColumn("key", text_key())
        )
        identifiers = materialize(_find_identifiers(texts))
        terms = _find_revealing_terms(
            documents, texts, identifiers, policy, materialize
        )

        tag = F.concat(F.lit("["), F.upper("kind"), F.lit("]"))
        tagged = identifiers.select(
            "key", "kind", "start", "end", tag.alias("replacement")
        )
        is_term = F.col("kind") == "term"
        standalone_terms = drop_nested_spans(
            tagged.unionByName(terms), "key", [is_term]
        ).filter(is_term)
        spans = materialize(tagged.unionByName(standalone_terms.drop("new_start")))

        rank = F.array_position(F.lit(list(KINDS)), F.col("kind"))
        ranked = F.collect_list(
            F.struct(rank, F.struct("kind", "start", "end").alias("span"))
        )
        spans_by_key = spans.groupBy("key").agg(
            F.sort_array(ranked)["span"].alias("spans")
        )
        with_edits = spans_by_key.join(collect_edits(spans, "key"), "key").join(
            texts, "key"
        )
        sanitised = apply_edits(F.col("text"), F.col("edits"))
        return written(
            with_edits.select("key", "spans", sanitised.alias("sanitised_text"))
        )


def _find_identifiers(texts: DataFrame) -> DataFrame:
    """Return the span, ``kind`` and normalised ``entity`` of each valid match."""
    matches_by_kind = [
        F.struct(
            F.lit(kind).alias("kind"), matches(F.col("text"), pattern).alias("found")
        )
        for kind, pattern in PATTERNS.items()
    ]
    exploded = texts.select("key", "copies", F.inline(F.array(*matches_by_kind)))
    candidates = matches_to_spans(exploded, F.col("found"), ["key", "copies", "kind"])

    kind = F.col("kind")
    digits = F.regexp_replace("value", "[^0-9]", "")
    octets_in_range = F.forall(
        F.split("value", r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    is_valid = (
        F.when(kind == "ip", octets_in_range)
        .when(
            kind == "card",
            F.when(F.length(digits).between(13, 19), _passes_luhn(digits)),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )
    normalised = F.when(kind.isin("card", "phone"), digits).otherwise(F.lower("value"))
    return candidates.filter(is_valid).withColumn(
        "entity", F.concat(kind, F.lit(":"), normalised)
    )


def _passes_luhn(digits: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    values = F.transform(F.split(F.reverse(digits), ""), luhn_value)
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _find_revealing_terms(
    documents: DataFrame,
    texts: DataFrame,
    identifiers: DataFrame,
    policy: RedactionPolicy,
    materialize: Materializer,
) -> DataFrame:
    """Return spans and replacements for terms that disclose an entity in the same text."""
    entity_freqs = _get_entity_frequencies(identifiers, materialize)
    words = matches_to_spans(
        texts.join(identifiers, "key", "semi"), matches(F.col("text"), TERM), ["key"]
    )
    terms = materialize(
        words.withColumn("term", F.lower("value"))
        .withColumn("broader", policy.generalise(F.col("term")))
        .drop("value")
    )
    disclosing_forms = materialize(
        _find_disclosing_forms(documents, texts, entity_freqs, policy, materialize)
    )

    unsafe = disclosing_forms.toDF("key", "entity", "broader").withColumn(
        "unsafe", F.lit(True)
    )
    revealing = terms.join(
        disclosing_forms.toDF("key", "entity", "term"), ["key", "term"]
    )
    revealing = revealing.join(unsafe, ["key", "entity", "broader"], "left")
    safe_form = F.when(F.count("unsafe") == 0, F.col("broader"))
    return (
        revealing.groupBy("key", "start", "end", "broader")
        .agg(F.coalesce(safe_form, F.lit(REMOVED)).alias("replacement"))
        .select("key", F.lit("term").alias("kind"), "start", "end", "replacement")
    )


def _discloses_entity(
    joint_count: Column, num_docs: int, policy: RedactionPolicy
) -> Column:
    """Check whether a form discloses an entity if they co-occur in ``joint_count`` documents."""
    entity_freq = F.col("with_entity")
    pseudocount = policy.smoothing
    lift = (joint_count * float(num_docs) / entity_freq + pseudocount) / (
        F.col("with_form") + pseudocount
    )
    return (lift > 1) & (
        F.log(lift) >= policy.max_disclosure * F.log(num_docs / entity_freq)
    )


def _get_entity_frequencies(
    identifiers: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return each text's entities with their document frequency, ``with_entity``.

    Entities that occur in the same set of texts are disclosed by the same terms. Only one
    representative per set is kept, so long address lists stay cheap to process.
    """
    text_entities = materialize(
        identifiers.select("key", "copies", "entity").distinct()
    )
    digest = F.struct(*(F.bit_xor(F.xxhash64(F.lit(seed), "key")) for seed in range(2)))
    entities = text_entities.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"), digest.alias("holders")
    )
    representatives = entities.groupBy("holders", "with_entity").agg(
        F.min("entity").alias("entity")
    )
    return materialize(
        text_entities.join(materialize(representatives.drop("holders")), "entity")
    )


def _find_disclosing_forms(
    documents: DataFrame,
    texts: DataFrame,
    entity_freqs: DataFrame,
    policy: RedactionPolicy,
    materialize: Materializer,
) -> DataFrame:
    """Return ``key``, ``entity`` and ``form`` for each form that discloses an entity in its text.

    A form is a lowercase term or its generalisation.
    """
    terms = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), 0))
    forms = let(
        terms, lambda arr: F.array_union(arr, F.transform(arr, policy.generalise))
    )
    form = F.explode(forms).alias("form")
    num_docs = documents.count()
    text_forms = materialize(
        texts.join(entity_freqs, "key", "semi").select("key", form)
    )
    doc_freqs = (
        documents.select(form).groupBy("form").agg(F.count("*").alias("with_form"))
    )
    form_freqs = text_forms.join(
        materialize(
            doc_freqs.join(text_forms.select("form").distinct(), "form", "semi")
        ),
        "form",
    )

    # The smaller document frequency bounds the co-occurrence count, so prune common forms early.
    may_disclose = _discloses_entity(
        F.least("with_entity", "with_form"), num_docs, policy
    )
    cooccurrences = materialize(
        form_freqs.join(entity_freqs, "key").filter(may_disclose)
    )
    pair_counts = cooccurrences.groupBy(
        "entity", "form", "with_entity", "with_form"
    ).agg(F.sum("copies").alias("with_both"))
    disclosing_pairs = materialize(
        pair_counts.filter(_discloses_entity(F.col("with_both"), num_docs, policy))
    )
    return cooccurrences.join(disclosing_pairs, ["entity", "form"], "semi").select(
        "key", "entity", "form"
    )
