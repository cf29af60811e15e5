"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers each model one feature of a clause. Their composition reads a sentence as a sequence of
word classes, rewrites words that are abusive in context to ``ABUSE``, and scores the clause as the product of
the arc weights along its path. "You are an idiot", "you are not an idiot" and "he called me an idiot" contain
the same insult but take different paths.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple

# Word classes. A clause ends at a PAUSE, such as a comma, or at the END of its sentence.
SYMBOLS = (
    "word",
    "insult",
    "harm",
    "intent",
    "target",
    "negation",
    "report",
    "quote",
    "pause",
    "end",
    "abuse",
)
WORD, INSULT, HARM, INTENT, TARGET, NEGATION, REPORT, QUOTE, PAUSE, END, ABUSE = SYMBOLS
CLAUSE_ENDS = (PAUSE, END)


class Arc(NamedTuple):
    state: Hashable
    output: str
    weight: float = 1.0


#: A deterministic weighted transducer, mapping (state, input symbol) to an arc. The initial state is 0.
Transducer = dict[tuple[int, str], Arc]


def _build_transducer(
    transition: Callable[[Hashable, str], Arc], initial_state: Hashable = 0
) -> Transducer:
    """Build a transducer from all states reachable from ``initial_state``, numbered in discovery order."""
    states, arcs = [initial_state], {}
    for state_id, state in enumerate(states):
        for symbol in SYMBOLS:
            arc = transition(state, symbol)
            if arc.state not in states:
                states.append(arc.state)
            arcs[state_id, symbol] = arc._replace(state=states.index(arc.state))
    return arcs


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` to ``second`` and multiplies their weights."""

    def transition(states: tuple[int, int], symbol: str) -> Arc:
        first_arc = first[states[0], symbol]
        second_arc = second[states[1], first_arc.output]
        return Arc(
            (first_arc.state, second_arc.state),
            second_arc.output,
            first_arc.weight * second_arc.weight,
        )

    return _build_transducer(transition, (0, 0))


def transduce(transducer: Transducer, symbols: Iterable[str]) -> Iterable[Arc]:
    """Yield the arc taken for each input symbol."""
    state = 0
    for symbol in symbols:
        yield (arc := transducer[state, symbol])
        state = arc.state


def _update_scope_countdown(
    remaining: int, symbol: str, trigger: str, scope_size: int
) -> int:
    """Return the words remaining in a scope. ``trigger`` resets it to ``scope_size`` and a clause end closes it."""
    return (
        scope_size
        if symbol == trigger
        else 0 if symbol in CLAUSE_ENDS else max(remaining - 1, 0)
    )


def build_negation_transducer(scope_size: int = 4) -> Transducer:
    """Build a transducer that rewrites ``INSULT`` and ``HARM`` to ``WORD`` within the scope of a negation."""

    def transition(remaining: int, symbol: str) -> Arc:
        return Arc(
            _update_scope_countdown(remaining, symbol, NEGATION, scope_size),
            WORD if remaining and symbol in (INSULT, HARM) else symbol,
        )

    return _build_transducer(transition)


def build_threat_transducer(scope_size: int = 4, weight: float = 3.0) -> Transducer:
    """Build a transducer that flags intent, harm and a target as abuse: "I will hurt you", but not "this will hurt"."""

    def transition(state: tuple[int, int], symbol: str) -> Arc:
        intent_scope, harm_scope = state
        if harm_scope and symbol == TARGET:
            return Arc((0, 0), ABUSE, weight)
        harm_scope = _update_scope_countdown(
            harm_scope, symbol if intent_scope or symbol != HARM else WORD, HARM, 3
        )
        return Arc(
            (
                _update_scope_countdown(intent_scope, symbol, INTENT, scope_size),
                harm_scope,
            ),
            symbol,
        )

    return _build_transducer(transition, (0, 0))


def build_insult_transducer(repeat_weight: float = 1.25) -> Transducer:
    """Build a transducer that rewrites ``INSULT`` to ``ABUSE`` and upweights clauses with consecutive insults."""

    def transition(state: str, symbol: str) -> Arc:
        if symbol == INSULT:
            return Arc(
                "after one" if state == "calm" else "piled",
                ABUSE,
                repeat_weight if state == "after one" else 1.0,
            )
        return Arc(
            "piled" if state == "piled" and symbol not in CLAUSE_ENDS else "calm",
            symbol,
        )

    return _build_transducer(transition, "calm")


def build_target_transducer(weight: float = 2.5) -> Transducer:
    """Build a transducer that upweights clauses containing both ``ABUSE`` and ``TARGET``, in either order."""

    def transition(seen: frozenset[str], symbol: str) -> Arc:
        next_seen = (
            frozenset() if symbol in CLAUSE_ENDS else seen | {symbol} & {TARGET, ABUSE}
        )
        return Arc(
            next_seen, symbol, weight if len(seen) < len(next_seen) == 2 else 1.0
        )

    return _build_transducer(transition, frozenset())


def build_reported_speech_transducer(weight: float = 0.1) -> Transducer:
    """Build a transducer that downweights abuse inside quotation marks or after a reporting verb, once per clause."""

    def transition(state: tuple[bool, bool, bool], symbol: str) -> Arc:
        reported, quoted, discounted = (False,) * 3 if symbol == END else state
        apply_discount = symbol == ABUSE and (reported or quoted) and not discounted
        state = (
            reported or symbol == REPORT,
            quoted != (symbol == QUOTE),
            apply_discount or discounted and symbol != PAUSE,
        )
        return Arc(state, symbol, weight if apply_discount else 1.0)

    return _build_transducer(transition, (False, False, False))


def build_abuse_grammar() -> Transducer:
    return functools.reduce(
        compose,
        (
            build_negation_transducer(),
            build_threat_transducer(),
            build_insult_transducer(),
            build_target_transducer(),
            build_reported_speech_transducer(),
        ),
    )
