"""Lexicon that maps words to the grammar's token kinds."""

from __future__ import annotations

from collections.abc import Iterable

import ahocorasick

from tapewatch.llm.toxicity.grammar import (
    ABUSE_KINDS,
    ADDRESS,
    INSULT,
    INTENT,
    LIMITER,
    LINE_END,
    NEGATOR,
    PAUSE,
    QUOTE,
    REPORT,
    SPEAKER,
    STOP,
    TARGET,
    THREAT,
    UNQUOTE,
)

# A term ending in this wildcard is a stem and matches any word with that prefix.
STEM_MARK = "*"
STEM_LENGTHS = range(3, 9)

# Common English, German, French and Spanish words, plus punctuation, by token kind.
_TOKENS_BY_KIND = {
    INSULT: """
        asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiots imbecile jerk
        loser losers moron morons pathetic scum scumbag stupid trash worthless
        abschaum arschloch depp dummkopf mistkerl trottel versager vollidiot
        abruti connard connasse crétin imbécile minable ordure salaud
        cabrón estúpida estúpido gilipollas idiota imbécil pendejo""",
    THREAT: """
        burn choke destroy hurt kill lynch murder punch shoot slaughter stab strangle
        abstechen erschießen erwürgen töten umbringen
        buter égorger étrangler frapper tuer
        apuñalar estrangular golpear matar mataré matarte""",
    ADDRESS: "you",
    TARGET: """
        your yours yourself yourselves
        bist dein deine dich dir euch
        te toi tu votre vous
        eres tú usted vosotros""",
    INTENT: """
        'll go going gonna shall should want will
        sollte werde werden
        allons vais veux
        quiero vamos voy""",
    NEGATOR: """
        't cannot hardly neither never no nobody nor not
        kein keine keinen nicht nie niemals
        aucun jamais ne pas
        jamás nadie ningún nunca""",
    LIMITER: "just merely more only bloß nur seulement solamente solo sólo",
    SPEAKER: "i we ich wir je yo",
    REPORT: """
        according accused alleged called claimed claims quoted reported said says told wrote
        behauptete nannte sagte schrieb
        disait dit écrit traité
        dice dijo escribió llamó""",
    QUOTE: '" “ „ « »',
    UNQUOTE: "”",
    PAUSE: ", ; : ( ) although but however aber sondern mais pero sino",
    STOP: ". ! ?",
}
KNOWN_TOKENS = {
    token: kind for kind, tokens in _TOKENS_BY_KIND.items() for token in tokens.split()
}
KNOWN_TOKENS["\n"] = LINE_END


class Lexicon:
    """The built-in tokens plus any additional `insults`, which may be words or stems."""

    def __init__(self, insults: Iterable[str] = ()):
        self.kinds = dict.fromkeys(insults, INSULT) | KNOWN_TOKENS
        stems = (term for term in self.kinds if term.endswith(STEM_MARK))
        self._stem_starts = {stem[: STEM_LENGTHS[0]] for stem in stems}
        self._abuse = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term, kind in self.kinds.items():
            if kind in ABUSE_KINDS:
                self._abuse.add_word(term.removesuffix(STEM_MARK))
        self._abuse.make_automaton()

    def term(self, token: str) -> str | None:
        """Return a lowercase token's exact match, falling back to its longest stem, then None."""
        if token in self.kinds:
            return token
        if token[: STEM_LENGTHS[0]] in self._stem_starts:
            for length in reversed(STEM_LENGTHS):
                if (stem := token[:length] + STEM_MARK) in self.kinds:
                    return stem
        return None

    def may_hold_abuse(self, text: str) -> bool:
        """Check whether any word starts with an insult or threat. If not, no clause can match."""
        text = text.lower()
        return any(
            end_index < length or not text[end_index - length].isalpha()
            for end_index, length in self._abuse.iter(text)
        )
