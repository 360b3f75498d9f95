"""Weighted finite-state grammar for scoring abusive clauses.

A cascade of five transducers rewrites a clause's word classes, each scaling the weight of the current word. Insults
and completed threats become ABUSE. A target increases the weight, while negation and reported speech reduce it. The
cascade is composed into one deterministic transducer, and a clause's score is the sum of the emitted ABUSE weights.
"""

from collections.abc import Callable, Hashable, Iterable
from enum import IntEnum
from functools import reduce
from typing import NamedTuple


class Symbol(IntEnum):
    """Word classes, plus ABUSE, which is only emitted by the transducers."""

    OTHER = 0
    INSULT = 1
    INTENT = 2
    VIOLENCE = 3
    TARGET = 4
    NEGATION = 5
    REPORT = 6
    QUOTE = 7
    BREAK = 8
    ABUSE = 9


class Arc(NamedTuple):
    """A transition: the next state, the output symbol and the weight multiplier."""

    state: Hashable
    output: Symbol
    weight: float = 1.0


class Transducer(NamedTuple):
    """A deterministic weighted transducer that emits one output symbol per input symbol."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]


# Number of words for which a cue, such as a target or a negation, stays in scope.
_CUE_WINDOW = 4


def _update_cue_window(reach: int, symbol: Symbol, cue: Symbol) -> int:
    return (
        _CUE_WINDOW
        if symbol == cue
        else 0 if symbol == Symbol.BREAK else max(reach - 1, 0)
    )


def _insult_transition(after_insult: bool, symbol: Symbol) -> Arc:
    """Rewrite each insult as ABUSE, with a higher weight if it directly follows another insult."""
    if symbol == Symbol.INSULT:
        return Arc(True, Symbol.ABUSE, 1.5 if after_insult else 1.0)
    return Arc(False, symbol)


def _threat_transition(state: tuple[int, int], symbol: Symbol) -> Arc:
    """Emit ABUSE when a target follows a violent verb, with a higher weight after an intent cue."""
    intent_window, violence_window = state
    if symbol == Symbol.TARGET and violence_window:
        return Arc((0, 0), Symbol.ABUSE, 3.0 if intent_window else 2.0)
    violence_window = (
        2
        if symbol == Symbol.VIOLENCE
        else max(violence_window - 1, 0) if symbol == Symbol.OTHER else 0
    )
    return Arc(
        (_update_cue_window(intent_window, symbol, Symbol.INTENT), violence_window),
        symbol,
    )


def _target_transition(reach: int, symbol: Symbol) -> Arc:
    """Upweight abuse that follows a target mention, treating it as directed at that target."""
    if symbol == Symbol.ABUSE and reach:
        return Arc(reach, symbol, 2.0)
    return Arc(_update_cue_window(reach, symbol, Symbol.TARGET), symbol)


def _negation_transition(reach: int, symbol: Symbol) -> Arc:
    """Downweight negated abuse. A second negation cancels the first."""
    if reach and symbol == Symbol.ABUSE:
        return Arc(reach, symbol, 0.05)
    if reach and symbol == Symbol.NEGATION:
        return Arc(0, symbol)
    return Arc(_update_cue_window(reach, symbol, Symbol.NEGATION), symbol)


def _reported_speech_transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Downweight abuse after a reporting verb or inside quotes, since it is attributed to another speaker."""
    is_reported, is_quoted = state
    if symbol == Symbol.ABUSE:
        return Arc(state, symbol, 0.1 if is_reported else 0.3 if is_quoted else 1.0)
    if symbol == Symbol.QUOTE:
        return Arc((is_reported and not is_quoted, not is_quoted), symbol)
    return Arc((is_reported or symbol == Symbol.REPORT, is_quoted), symbol)


CASCADE = (
    Transducer(False, _insult_transition),
    Transducer((0, 0), _threat_transition),
    Transducer(0, _target_transition),
    Transducer(0, _negation_transition),
    Transducer((False, False), _reported_speech_transition),
)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` into ``second`` and multiplies their weights."""

    def step(state: tuple[Hashable, Hashable], symbol: Symbol) -> Arc:
        first_arc = first.step(state[0], symbol)
        second_arc = second.step(state[1], first_arc.output)
        return Arc(
            (first_arc.state, second_arc.state),
            second_arc.output,
            first_arc.weight * second_arc.weight,
        )

    return Transducer((first.start, second.start), step)


class ClauseGrammar:
    """The composed cascade, compiled into a transition table over its reachable states."""

    def __init__(self):
        transducer = reduce(compose, CASCADE)
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._table: list[list[tuple[int, float]]] = []
        for state in states:
            arcs = [transducer.step(state, symbol) for symbol in Symbol]
            for arc in arcs:
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            self._table.append(
                [
                    (state_ids[arc.state], arc.weight * (arc.output == Symbol.ABUSE))
                    for arc in arcs
                ]
            )

    def weight(self, clause: Iterable[tuple[Symbol, float]]) -> float:
        """Return the abuse score of a clause, given as (word class, lexicon weight) pairs."""
        state, total = 0, 0.0
        for symbol, lexicon_weight in clause:
            state, multiplier = self._table[state][symbol]
            total += multiplier * lexicon_weight
        return total
