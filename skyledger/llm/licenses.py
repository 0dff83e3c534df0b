"""License notice detection with a positional index of rare words, using only native Spark expressions.

One pass over the corpus computes the inverse document frequency (IDF) of the template words. Each template is
then indexed by the two rarest words of its first key phrase, along with their offsets. Each document is searched
for the indexed words, and a template is a candidate wherever both of its postings imply the same start position.
The candidate's key phrases are verified and its other words are scored. Indexed words are required for a match,
so the index causes no false negatives. Matching runs within each row, so no text is shuffled.
"""

import json
import math
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import pack_doc_struct, unpack_doc_struct
from skyledger.llm.license_templates import TEMPLATES, WORD_PATTERN, Template

MIN_SCORE = 0.7
# Maximum distance, in words, of a word or later key phrase from its expected position in the template.
SLACK_WORDS = 8
# Sentinel that is never a word. It is appended to every document, so its count is the total document count.
ALL_DOCUMENTS_KEY = ""

INDEX_SCHEMA = """array<struct<
    template: int,
    label: string,
    postings: array<struct<word: string, offset: int>>,
    key_phrase: array<string>,
    later_phrases: array<string>,
    length: int,
    words: array<struct<word: string, offset: int, weight: double>>>>"""


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return every row of ``docs`` with ``n_words`` and all ``licenses`` detected in its full text.

    Each match has a ``start`` (the zero-based word offset of its first key phrase), a ``template`` index, a ``label``
    and a ``score``. The score is the IDF-weighted fraction of template words found near their expected positions,
    and must be at least ``min_score``. Matches are sorted by start and template, and may overlap. Matching ignores
    ASCII case, punctuation and line breaks. Null and empty texts have no words or licenses. Duplicate rows are kept.
    """
    entries = _build_index_entries(templates, compute_idf(docs, templates))
    index = _typed_literal(entries, INDEX_SCHEMA)
    indexed_words = _typed_literal(
        sorted({posting["word"] for entry in entries for posting in entry["postings"]}),
        "array<string>",
    )
    words, rare_words = F.col("words"), F.col("rare")

    def has_indexed_words(entry: Column) -> Column:
        return F.forall(
            entry["postings"],
            lambda posting: F.array_contains(rare_words, posting["word"]),
        )

    positions = F.filter(
        F.sequence(F.lit(0), F.size(words) - 1),
        lambda pos: F.array_contains(rare_words, F.get(words, pos)),
    )
    df = pack_doc_struct(docs, words=_tokenize(F.col("text"))).withColumn(
        "rare", F.array_intersect(words, indexed_words)
    )
    df = df.withColumn("entries", F.filter(index, has_indexed_words))
    df = df.withColumn("positions", F.when(F.size("entries") > 0, positions))

    matches = F.flatten(
        F.transform(
            "entries", lambda entry: _match_template(entry, words, F.col("positions"))
        )
    )
    licenses = F.sort_array(
        F.filter(matches, lambda notice: notice["score"] >= min_score)
    )
    return unpack_doc_struct(df, n_words=F.size(words).cast("long"), licenses=licenses)


def compute_idf(docs: DataFrame, templates: Sequence[Template]) -> dict[str, float]:
    """Compute the smoothed IDF of each template word over all documents."""
    vocabulary = sorted({word for template in templates for word in template.words})
    matched_words = F.array_intersect(
        _tokenize(F.col("text")), _typed_literal(vocabulary, "array<string>")
    )
    doc_freqs = dict(
        docs.select(F.explode(F.array_append(matched_words, ALL_DOCUMENTS_KEY)))
        .groupBy("col")
        .count()
        .collect()
    )
    n_docs = doc_freqs.get(ALL_DOCUMENTS_KEY, 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _tokenize(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def _typed_literal(value: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _build_index_entries(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> list[dict]:
    """Build one index entry per template. Offsets are relative to the first word of the first key phrase."""
    entries = []
    for template_id, template in enumerate(templates):
        key_phrase, *later_phrases = template.key_phrases
        rarest = sorted(enumerate(key_phrase), key=lambda posting: -idf[posting[1]])[:2]
        words_with_offsets = enumerate(template.words, -template.words_before_key)
        total_idf = sum(idf[word] for word in template.words)
        entry = {
            "template": template_id,
            "label": template.label,
            "postings": [
                {"word": word, "offset": offset}
                for offset, word in (rarest[0], rarest[-1])
            ],
            "key_phrase": key_phrase,
            "later_phrases": [f" {' '.join(phrase)} " for phrase in later_phrases],
            "length": len(template.words) - template.words_before_key,
            "words": [
                {"word": word, "offset": offset, "weight": idf[word] / total_idf}
                for offset, word in words_with_offsets
            ],
        }
        entries.append(entry)
    return entries


def _match_template(entry: Column, words: Column, positions: Column) -> Column:
    """Find and score the matches of one template that contain all of its key phrases.

    ``positions`` holds the offsets of the document's indexed rare words.
    """

    def find_candidate_starts(posting: Column) -> Column:
        hits = F.filter(
            positions,
            lambda pos: (F.get(words, pos) == posting["word"])
            & (pos >= posting["offset"]),
        )
        return F.transform(hits, lambda pos: pos - posting["offset"])

    def has_key_phrases(start: Column) -> Column:
        region = F.concat_ws(
            " ",
            F.lit(""),
            F.slice(words, start + 1, entry["length"] + SLACK_WORDS),
            F.lit(""),
        )
        has_first_phrase = (
            F.slice(words, start + 1, F.size(entry["key_phrase"]))
            == entry["key_phrase"]
        )
        return has_first_phrase & F.forall(
            entry["later_phrases"], lambda phrase: F.contains(region, phrase)
        )

    def score_match(start: Column) -> Column:
        def penalize_missing_word(acc: Column, expected: Column) -> Column:
            window_start = F.greatest(
                start + expected["offset"] - SLACK_WORDS, F.lit(0)
            )
            is_in_window = F.array_contains(
                F.slice(words, window_start + 1, 2 * SLACK_WORDS + 1), expected["word"]
            )
            return F.when(is_in_window, acc).otherwise(acc - expected["weight"])

        score = F.aggregate(entry["words"], F.lit(1.0), penalize_missing_word)
        template_fields = (entry[name].alias(name) for name in ("template", "label"))
        return F.struct(start.alias("start"), *template_fields, score.alias("score"))

    starts = F.array_intersect(
        find_candidate_starts(entry["postings"][0]),
        find_candidate_starts(entry["postings"][1]),
    )
    return F.transform(F.filter(starts, has_key_phrases), score_match)
