"""Detect abusive clauses in documents and aggregate their weights into a toxicity score."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, expm1, lit
from pyspark.sql.pandas.types import from_arrow_type

from tapewatch.llm.text import sanitize_utf8
from tapewatch.llm.toxicity.grammar import (
    ABUSE_KINDS,
    CLAUSE_ENDS,
    LABEL_WEIGHTS,
    WORD,
    compile_clause_grammar,
)
from tapewatch.llm.toxicity.lexicon import Lexicon

# Default weight for terms missing from the model. A single such insult scores about 0.6.
TERM_WEIGHT = 0.9

_TOKEN_PATTERN = re.compile(
    r"""[^\W\d_]+|'(?:t|ll)\b|[\n.!?,;:()"“”„«»]""", re.IGNORECASE
)
# A straight quote right after a word or number, such as an inch mark, never opens a quotation.
_CLOSING_QUOTE_PATTERN = re.compile(r'"(?<=\w")')
_CLAUSES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "pattern": pa.list_(pa.string()),
            "terms": pa.list_(pa.string()),
            "weight": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for the clause grammar. The defaults work without training.

    Attributes:
        terms: Weights of words and stems. Terms missing from the lexicon are added as insults.
        labels: Weight of each pattern label.
        background: Baseline weight of a document with no matching clauses.
        steepness: Exponent applied to the total clause weight. Above 1, multiple clauses count
            for more than the sum of their individual contributions.
    """

    terms: Mapping[str, float] = field(default_factory=dict)
    labels: Mapping[str, float] = field(default_factory=LABEL_WEIGHTS.copy)
    background: float = 0.01
    steepness: float = 1.0


class ClauseMatcher:
    """Runs the composed grammar over texts."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._lexicon = Lexicon(model.terms)
        self._arcs = compile_clause_grammar()

    def clauses(self, text: str) -> Iterator[dict]:
        """Yield the matching clauses.

        Each weight is the sum of the distinct terms' weights times the product of label weights.
        """
        if not self._lexicon.may_hold_abuse(text):
            return
        kinds = self._lexicon.kinds
        state, start, abuse_terms = 0, 0, set()
        text = _CLOSING_QUOTE_PATTERN.sub("”", text.replace("’", "'"))
        for token in _TOKEN_PATTERN.finditer(text + "\n"):
            term = self._lexicon.term(token[0].lower())
            kind = kinds.get(term, WORD)
            state, patterns = self._arcs[state][kind]
            for pattern in patterns:
                terms = sorted(
                    term for term in abuse_terms if kinds[term] == pattern[0]
                )
                weight = sum(self._model.terms.get(term, TERM_WEIGHT) for term in terms)
                weight *= math.prod(self._model.labels[label] for label in pattern)
                span = {"start": start, "end": token.start()}
                yield {**span, "pattern": pattern, "terms": terms, "weight": weight}
            if kind in ABUSE_KINDS:
                abuse_terms.add(term)
            elif kind in CLAUSE_ENDS:
                start, abuse_terms = token.end(), set()


def match_clauses(text: Column | str, model: ToxicityModel) -> Column:
    """Return a text's matching clauses as an array of structs.

    Each struct has `start` and `end` offsets in code points, `pattern`, `terms` and `weight`.
    """
    matcher = ClauseMatcher(model)

    def match_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(matcher.clauses(text.as_py())) for text in texts], _CLAUSES_TYPE
        )

    return arrow_udf(match_batch, from_arrow_type(_CLAUSES_TYPE))(sanitize_utf8(text))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Score each row independently on its full text. Ids pass through; other columns are ignored.

    `score` is `1 - exp(-background - weight ** steepness)`, where `weight` is the sum of the clause
    weights. Empty text gets only the background score.

    Returns `doc_id`, `score` and the `clauses` from `match_clauses`.
    """
    matched = documents.select("doc_id", match_clauses("text", model).alias("clauses"))
    weight = aggregate("clauses.weight", lit(0.0), lambda acc, x: acc + x)
    score = -expm1(-model.background - weight**model.steepness)
    return matched.select("doc_id", score.alias("score"), "clauses")
