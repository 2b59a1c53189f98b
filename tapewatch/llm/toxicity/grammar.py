"""Five finite-state transducers, composed into one that detects abusive clauses.

A symbol is a tuple of labels. Each input symbol has a single label, the token kind. The
transducers add labels to insults and threats and emit them at the end of the clause as *patterns*,
such as `(INSULT, NEGATED, AIMED)`. Each label has a weight, and a pattern's weight is the product
of its label weights.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import reduce
from typing import NamedTuple

# Token kinds.
WORD = "word"
INSULT = "insult"
THREAT = "threat"
TARGET = "target"
INTENT = "intent"
NEGATOR = "negator"
REPORT = "report"
QUOTE = "quote"
PAUSE = "pause"
STOP = "stop"
LIMITER = "limiter"
SPEAKER = "speaker"
UNQUOTE = "unquote"
LINE_END = "line end"
ADDRESS = "address"
ABUSE_KINDS = (INSULT, THREAT)
TARGET_KINDS = (TARGET, ADDRESS)
CLAUSE_ENDS = (PAUSE, STOP, LINE_END)
_CONTEXT_KINDS = (
    *TARGET_KINDS,
    INTENT,
    NEGATOR,
    LIMITER,
    SPEAKER,
    REPORT,
    QUOTE,
    UNQUOTE,
)
TOKEN_KINDS = (WORD, *ABUSE_KINDS, *_CONTEXT_KINDS, *CLAUSE_ENDS)

# Labels added by the transducers.
REPORTED = "reported"
NEGATED = "negated"
INTENDED = "intended"
AIMED = "aimed"

# Default label weights, before training.
LABEL_WEIGHTS = {
    INSULT: 1,
    THREAT: 0.05,
    REPORTED: 0.04,
    NEGATED: 0.03,
    INTENDED: 6,
    AIMED: 4,
}

_NEGATION_WINDOW = 3

Symbol = tuple[str, ...]
Arc = tuple[Hashable, tuple[Symbol, ...]]


class Transducer(NamedTuple):
    """A deterministic transducer: `step(state, symbol)` returns the next state and the output."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of `first` to `second`. Its states are pairs."""

    def step(state: tuple, symbol: Symbol) -> Arc:
        first_state, first_output = first.step(state[0], symbol)
        second_state, output = state[1], ()
        for intermediate_symbol in first_output:
            second_state, second_output = second.step(second_state, intermediate_symbol)
            output += second_output
        return (first_state, second_state), output

    return Transducer((first.start, second.start), step)


def build_transition_table(transducer: Transducer) -> list[dict[str, Arc]]:
    """Return the arcs of every reachable state, keyed by token kind. The start state is 0."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    for state in states:
        arcs = {}
        for kind in TOKEN_KINDS:
            next_state, output = transducer.step(state, (kind,))
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs[kind] = (state_ids[next_state], output)
        table.append(arcs)
    return table


def _label_reported_speech(state: tuple[bool, bool, bool], symbol: Symbol) -> Arc:
    """Label abuse as `REPORTED` if it is quoted or follows a reporting verb in the same sentence.

    First-person phrases such as "I told you" do not count as reported speech.
    """
    in_quote, in_indirect_speech, after_speaker = state
    kind = symbol[0]
    if kind in ABUSE_KINDS and (in_quote or in_indirect_speech):
        symbol += (REPORTED,)
    in_quote = kind not in (UNQUOTE, LINE_END) and in_quote != (kind == QUOTE)
    in_indirect_speech = kind not in (STOP, LINE_END) and (
        in_indirect_speech or (kind == REPORT and not after_speaker)
    )
    return (in_quote, in_indirect_speech, kind == SPEAKER), (symbol,)


def _label_negation(state: tuple[int, bool], symbol: Symbol) -> Arc:
    """Label abuse as `NEGATED` if it closely follows a negator in the same clause.

    "Not only" does not negate, nor does a negator right before a direct address, as in "no you".
    """
    window_remaining, after_negator = state
    kind = symbol[0]
    if kind in ABUSE_KINDS:
        return (window_remaining, False), (
            (*symbol, NEGATED) if window_remaining else symbol,
        )
    if kind == NEGATOR:
        return (_NEGATION_WINDOW, True), ()
    if kind in (LIMITER, *CLAUSE_ENDS) or (kind == ADDRESS and after_negator):
        return (0, False), (symbol,)
    return (max(window_remaining - (kind in (WORD, SPEAKER)), 0), False), (symbol,)


def _least_mitigated(held: Symbol | None, symbol: Symbol) -> Symbol:
    """Return the symbol with fewer mitigating labels, which determines the clause's pattern."""
    return symbol if held is None or len(symbol) < len(held) else held


def _collect_insults(held: Symbol | None, symbol: Symbol) -> Arc:
    """Merge a clause's insults into one pattern, emitted at the end of the clause."""
    if symbol[0] == INSULT:
        return _least_mitigated(held, symbol), ()
    if symbol[0] in CLAUSE_ENDS and held:
        return None, (held, symbol)
    return held, (symbol,)


def _collect_threats(state: tuple[bool, Symbol | None], symbol: Symbol) -> Arc:
    """Merge a clause's violent verbs into one pattern, marked `INTENDED` if intent came first."""
    has_intent, pending = state
    if symbol[0] == THREAT:
        return (has_intent, _least_mitigated(pending, symbol)), ()
    if symbol[0] not in CLAUSE_ENDS:
        return (has_intent or (symbol[0] == INTENT and not pending), pending), (symbol,)
    if not pending:
        return (False, None), (symbol,)
    return (False, None), ((*pending, INTENDED) if has_intent else pending, symbol)


def _target(aimed: bool, symbol: Symbol) -> Arc:
    """Label patterns as `AIMED` if their clause addresses someone, and drop non-pattern symbols.

    A violent verb with neither intent nor a target is not treated as a threat.
    """
    kind = symbol[0]
    if kind not in ABUSE_KINDS:
        return kind not in CLAUSE_ENDS and (aimed or kind in TARGET_KINDS), ()
    if aimed:
        return aimed, ((*symbol, AIMED),)
    return aimed, (symbol,) if kind == INSULT or INTENDED in symbol else ()


def compile_clause_grammar() -> list[dict[str, Arc]]:
    """Compile the grammar into one transition table that emits patterns on clause-ending tokens."""
    cascade = [
        Transducer((False, False, False), _label_reported_speech),
        Transducer((0, False), _label_negation),
        Transducer(None, _collect_insults),
        Transducer((False, None), _collect_threats),
        Transducer(False, _target),
    ]
    return build_transition_table(reduce(compose, cascade))
