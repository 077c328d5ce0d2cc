"""A grammar for detecting insults and threats, composed of five weighted finite-state transducers.

The transducers consume each token's role. The first two emit ``MATCH`` at the end of a pattern, and
the others scale its weight based on context within the clause. For example, "you are an idiot"
scores higher than "idiot", while "you are not an idiot" and "she said you are an idiot" score much
lower.
"""

from enum import IntEnum
from functools import partial, reduce
from typing import NamedTuple

from nightload.llm.transducers import Transducer


class Role(IntEnum):
    WORD = 0
    INSULT = 1
    INTENT = 2
    VIOLENCE = 3
    TARGET = 4
    NEGATION = 5
    REPORT = 6
    QUOTE = 7
    PAUSE = 8
    CLAUSE_END = 9
    LINE_END = 10
    MATCH = 11
    THIRD_PARTY = 12


# Lowercase English lexicon for each role. Additional insults are learned from labels.
ENGLISH = {
    Role.INSULT: "asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers"
    " moron morons scum scumbag stupid",
    Role.INTENT: "gonna going i'll shall should we'll will",
    Role.VIOLENCE: "beat burn destroy hang hurt kill murder punch shoot stab strangle",
    Role.TARGET: "u ya you you're your yourself yourselves",
    Role.THIRD_PARTY: "her him them",
    Role.NEGATION: "ain't aren't don't hardly isn't never no nobody nor not wasn't won't wouldn't",
    Role.REPORT: "accused alleged called claimed claims quoted reported said says told wrote",
    Role.QUOTE: '" “ ” « »',
    Role.PAUSE: ", : but",
    Role.CLAUSE_END: ". ! ? ;",
    Role.LINE_END: "¶",
}

PERSON_ROLES = (Role.TARGET, Role.THIRD_PARTY)
# Scope of each type of trigger word, in tokens.
INTENT_REACH = 4
OBJECT_REACH = 2
TARGET_REACH = 4
NEGATION_REACH = 4


class Weights(NamedTuple):
    """Multipliers that each rule applies to a match. A standalone insult has weight 1."""

    threat: float = 0.5
    announced_threat: float = 3.0
    third_party_threat: float = 1.0
    heaped_insult: float = 1.5
    aimed: float = 2.0
    negated: float = 0.1
    reported: float = 0.15


# Each rule gets a distinct prime, so factoring a match's weight identifies the rules that fired.
RULE_PRIMES = Weights(2, 3, 5, 7, 11, 13, 17)


def build_abuse_grammar(weights: Weights = Weights()) -> Transducer:
    rules = [
        ((0, 0, False), _threat_rule),
        (False, _insult_rule),
        (0, _target_rule),
        (0, _negation_rule),
        ((False, False), _reported_speech_rule),
    ]
    transducers = (
        Transducer.build(start, partial(rule, weights), len(Role))
        for start, rule in rules
    )
    return reduce(Transducer.then, transducers)


def _decay_scope(reach: int, role: int) -> int:
    """Decrement the remaining scope, resetting it to 0 at a pause, clause end or line end."""
    return (
        0 if role in (Role.PAUSE, Role.CLAUSE_END, Role.LINE_END) else max(reach - 1, 0)
    )


def _threat_rule(weights: Weights, state: tuple[int, int, bool], role: int):
    """Match a violent verb with a target ("kill you"), weighted higher after intent ("I will")."""
    intent_scope, violence_scope, has_intent = state
    if role in PERSON_ROLES and violence_scope:
        threat_weight = weights.announced_threat if has_intent else weights.threat
        target_weight = weights.third_party_threat if role == Role.THIRD_PARTY else 1.0
        return (0, 0, False), Role.MATCH, threat_weight * target_weight
    if role == Role.VIOLENCE:
        return (intent_scope, OBJECT_REACH, intent_scope > 0), role, 1.0
    intent_scope = (
        INTENT_REACH if role == Role.INTENT else _decay_scope(intent_scope, role)
    )
    violence_scope = _decay_scope(violence_scope, role)
    return (intent_scope, violence_scope, has_intent and violence_scope > 0), role, 1.0


def _insult_rule(weights: Weights, after_insult: bool, role: int):
    """Match an insult, weighted higher if it immediately follows another."""
    if role == Role.INSULT:
        return True, Role.MATCH, weights.heaped_insult if after_insult else 1.0
    return False, role, 1.0


def _target_rule(weights: Weights, reach: int, role: int):
    weight = weights.aimed if reach and role == Role.MATCH else 1.0
    return (
        TARGET_REACH if role in PERSON_ROLES else _decay_scope(reach, role),
        role,
        weight,
    )


def _negation_rule(weights: Weights, reach: int, role: int):
    weight = weights.negated if reach and role == Role.MATCH else 1.0
    return (
        NEGATION_REACH if role == Role.NEGATION else _decay_scope(reach, role),
        role,
        weight,
    )


def _reported_speech_rule(weights: Weights, state: tuple[bool, bool], role: int):
    """Downweight matches after a verb like "said" in the same clause, or in quotes on one line."""
    in_reported_speech, in_quotes = state
    weight = (
        weights.reported
        if (in_reported_speech or in_quotes) and role == Role.MATCH
        else 1.0
    )
    if role == Role.LINE_END:
        return (False, False), role, weight
    in_reported_speech = role == Role.REPORT or (
        in_reported_speech and role != Role.CLAUSE_END
    )
    return (in_reported_speech, in_quotes != (role == Role.QUOTE)), role, weight
