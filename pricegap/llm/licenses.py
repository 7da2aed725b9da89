"""Detect license notices with a positional index of their rarest words, using only native Spark expressions.

A word's inverse document frequency (IDF) across the notices measures how well it identifies one. Each notice is indexed
by its highest-IDF keywords and their offsets. A file's license keywords are extracted first, which narrows down the
candidate notices and the rare words to look up. The postings of those words vote for a notice's start position. Where
all of a notice's postings agree within a tolerance, its key phrases are verified and its full text is scored.

The index is no larger than the list of notices, so it is embedded in the query plan. The corpus is scanned once and no
text is shuffled.
"""

import json
import math
import string
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    coalesce,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    translate,
    when,
)

from pricegap.functions.binding import let
from pricegap.functions.records import make_struct
from pricegap.llm.frames import expand_struct
from pricegap.llm.notices import NOTICES, WORD_PATTERN, Notice

_TEMPLATES_SCHEMA = (
    "array<struct<label:string,keys:array<string>,rarest:array<string>,"
    "phrases:array<struct<offsets:array<int>,words:array<string>>>,"
    "words:array<struct<offset:int,word:string,idf:double>>>>"
)


def scan_licenses(
    docs_df: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    rare_words: int = 2,
    slack: int = 4,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, which lists every position where all key phrases of a notice match.

    The phrase with the rarest keyword anchors a match, and each other phrase may be shifted by up to ``slack`` words.
    A match has the 0-based ``first_word`` of its first key phrase, the ``notice`` index, its ``label``, and a
    ``score``: the IDF-weighted fraction of all the notice's words found within ``slack`` of their expected offsets.
    Matches are in text order and may overlap. ASCII case and ASCII punctuation are ignored. Only keywords are indexed,
    ``rare_words`` per notice, so no match is missed.

    Each row is scanned independently and in full, so ids may be null or duplicated. A null or empty text has no words
    and no matches.
    """
    phrases = [[words for _, words in notice.key_phrases()] for notice in notices]
    if not phrases or not all(
        notice_phrases and all(notice_phrases) for notice_phrases in phrases
    ):
        raise ValueError("there must be notices, and each needs a key phrase in braces")
    lowercase_text = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    index = _NoticeIndex(notices, rare_words, slack)

    def scan_words(words: Column) -> Column:
        return make_struct(
            n_words=size(words).cast("bigint"), licenses=index.places(words)
        )

    return expand_struct(
        docs_df,
        let(regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0), scan_words),
    )


def _typed_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _safe_slice(values: Column, start: Column, length: Column | int) -> Column:
    """Slice ``length`` values from the 0-based ``start``, clipped to the array bounds. ``start`` may be negative."""
    return F.slice(
        values,
        greatest(start, lit(0)) + 1,
        greatest(least(start, lit(0)) + length, lit(0)),
    )


class _NoticeIndex:
    """Notice templates and the postings of their rarest keywords, stored as literals in the query plan."""

    def __init__(self, notices: Sequence[Notice], rare_words: int, slack: int):
        doc_freq = Counter(word for notice in notices for word in set(notice.words()))
        idf = {
            word: math.log1p(len(notices) / count) for word, count in doc_freq.items()
        }
        postings = defaultdict(list)
        templates = []
        shifts = sorted(range(-slack, slack + 1), key=abs)
        for notice_id, notice in enumerate(notices):
            keys = [
                (word, start + pos, start)
                for start, words in notice.key_phrases()
                for pos, word in enumerate(words)
            ]
            keys.sort(key=lambda key: -idf[key[0]])
            for rank, (word, offset, _) in enumerate(keys[:rare_words]):
                postings[word].append(
                    {"notice": notice_id, "offset": offset, "rank": rank}
                )
            phrases = [
                {
                    "offsets": (
                        [start]
                        if start == keys[0][2]
                        else [start + shift for shift in shifts]
                    ),
                    "words": words,
                }
                for start, words in notice.key_phrases()
            ]
            keywords = [word for word, _, _ in keys]
            words = [
                {"offset": pos, "word": word, "idf": idf[word]}
                for pos, word in enumerate(notice.words())
            ]
            fields = {
                "keys": keywords,
                "rarest": keywords[:rare_words],
                "phrases": phrases,
                "words": words,
            }
            templates.append({"label": notice.label, **fields})
        self._slack = slack
        self._reach = (slack + 1) * rare_words
        self._key_words = _typed_literal(
            sorted({word for template in templates for word in template["keys"]}),
            "array<string>",
        )
        self._postings = _typed_literal(
            postings, "map<string,array<struct<notice:int,offset:int,rank:int>>>"
        )
        self._templates = _typed_literal(templates, _TEMPLATES_SCHEMA)

    def places(self, words: Column) -> Column:
        votes = let(
            self._rare_words(words),
            lambda rare_words: when(
                size(rare_words) > 0, self._votes(words, rare_words)
            ),
        )
        matches = transform(
            let(votes, self._agreed), lambda candidate: self._verified(words, candidate)
        )
        return coalesce(sort_array(array_compact(matches)), array())

    def _rare_words(self, words: Column) -> Column:
        """Return the highest-IDF keywords of each notice whose keywords all appear in the file."""

        def select_rarest(found_keywords: Column) -> Column:
            def has_all_keywords(template: Column) -> Column:
                return forall(
                    template["keys"],
                    lambda keyword: array_contains(found_keywords, keyword),
                )

            return array_distinct(
                flatten(F.filter(self._templates, has_all_keywords)["rarest"])
            )

        return let(array_intersect(words, self._key_words), select_rarest)

    def _votes(self, words: Column, rare_words: Column) -> Column:
        """Return sorted votes for a notice and start position, one per posting of each rare word in the text."""

        def get_votes(pos: Column) -> Column:
            return transform(
                self._postings[words[pos]],
                lambda posting: make_struct(
                    notice=posting["notice"],
                    start=pos - posting["offset"],
                    rank=posting["rank"],
                ),
            )

        positions = array_compact(
            transform(
                words, lambda word, pos: when(array_contains(rare_words, word), pos)
            )
        )
        return sort_array(flatten(transform(positions, get_votes)))

    def _agreed(self, votes: Column) -> Column:
        """Keep the votes from each notice's rarest word that all its other postings agree with, within the slack."""

        def is_candidate(vote: Column, pos: Column) -> Column:
            def agrees(other: Column) -> Column:
                return (other["notice"] == vote["notice"]) & (
                    F.abs(other["start"] - vote["start"]) <= self._slack
                )

            ranks = array_distinct(
                F.filter(
                    _safe_slice(votes, pos - self._reach, 2 * self._reach + 1), agrees
                )["rank"]
            )
            return (vote["rank"] == 0) & (
                size(ranks) == size(self._templates[vote["notice"]]["rarest"])
            )

        return F.filter(votes, is_candidate)

    def _verified(self, words: Column, candidate: Column) -> Column:
        """Return a scored match if all of the candidate's key phrases are present, otherwise null."""
        template = self._templates[candidate["notice"]]

        def find_nearest_start(phrase: Column) -> Column:
            starts = transform(
                phrase["offsets"], lambda offset: candidate["start"] + offset
            )
            expected = phrase["words"]
            return get(
                F.filter(
                    starts,
                    lambda start: _safe_slice(words, start, size(expected)) == expected,
                ),
                0,
            )

        def is_near_offset(word: Column) -> Column:
            window = _safe_slice(
                words,
                candidate["start"] + word["offset"] - self._slack,
                2 * self._slack + 1,
            )
            return array_contains(window, word["word"])

        def sum_idf(template_words: Column) -> Column:
            return aggregate(
                template_words, lit(0.0), lambda acc, word: acc + word["idf"]
            )

        def score_match(starts: Column) -> Column:
            match = make_struct(
                first_word=starts[0].cast("bigint"),
                notice=candidate["notice"],
                label=template["label"],
                score=sum_idf(F.filter(template["words"], is_near_offset))
                / sum_idf(template["words"]),
            )
            return when(forall(starts, isnotnull), match)

        return let(transform(template["phrases"], find_nearest_start), score_match)
