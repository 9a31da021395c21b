"""Licence notices in texts, matched against templates with optional and replaceable regions.

A template is a line of words.  ``[ ... ]`` may be missing from the text, and ``{a-b}`` stands for
``a`` to ``b`` words of any kind, such as a holder's name.  Each template becomes an automaton over
words; it accepts a place in a text only if all other words stand there exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

# Names of licences by label.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

# The whole mandatory wording of licences that are given in full; list numbers, names and some known variants may differ.
MIT = """
permission is hereby granted free of charge to any person obtaining a copy of {1-4} and associated documentation files
[the software] to deal in the software without restriction including without limitation the rights to use copy modify
merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is
furnished to do so subject to the following conditions
[1] the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies
or substantial portions of the software
[2] the software is provided as is without warranty of any kind express or implied including but not limited to the
warranties of merchantability fitness for a particular purpose and noninfringement in no event shall {1-12} be liable
for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in
connection with the software or the use or other dealings in the software
"""
BSD = """
redistribution and use in source and binary forms with or without modification are permitted provided that the following
conditions are met
[1] [a] redistributions of source code must retain the above copyright notice this list of conditions and the following
disclaimer
[2] [b] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following
disclaimer in the documentation and or other materials provided with the distribution
[[3] [c] all advertising materials mentioning features or use of this software must display the following acknowledgement
this product includes software developed by {1-16}]
[[3] [4] [c] [d] neither the name of {1-12} nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission]
this software is provided by {1-12} as is and any express or implied warranties including but not limited to the implied
warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {1-12} be liable for
any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of
substitute goods or services loss of use data or profits or business interruption however caused and on any theory of
liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use
of this software even if advised of the possibility of such damage
"""
ISC = """
permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted
provided that the above copyright notice and this permission notice appear in all copies
the software is provided as is and {1-12} disclaims all warranties with regard to this software including all implied
warranties of merchantability and fitness in no event shall {1-12} be liable for any special direct indirect or
consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract
negligence or other tortious action arising out of or in connection with the use or performance of this software
"""

# Wording of licence notices by label.
NOTICES = [
    ("mit", "released under the [terms of the] mit license"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("gpl-2.0", "gnu general public license [as published by the free software foundation] [either] version 2"),
    ("gpl-3.0", "gnu general public license [as published by the free software foundation] [either] version 3"),
    ("cc-by-4.0", "licensed under [a] cc by 4 0"),
    ("cc-by-sa-4.0", "licensed under [a] cc by sa 4 0"),
    ("cc-by-nc-4.0", "licensed under [a] cc by nc 4 0"),
    *((label, text.replace("as is", quoted)) for label, text in (("mit", MIT), ("bsd", BSD), ("isc", ISC))
      for quoted in ("as is", "“as is”")),  # curly quotes are part of a word
    ("reserved", "copyright [c] {1-12} all rights reserved"),
]

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


@dataclass
class State:
    """A place in a template: the word that leads on, or any word, and states reached without one."""

    word: bytes | None = None
    any_word: bool = False
    skips: list[int] = field(default_factory=list)


class Template:
    """The automaton of one template; reading a word in state ``i`` leads to state ``i + 1``."""

    def __init__(self, text: str):
        self.states, begun = [], []
        for part in text.replace("[", " [ ").replace("]", " ] ").split():
            if part == "[":
                begun.append(len(self.states))
                self.states.append(State())
            elif part == "]":
                self.states[begun.pop()].skips.append(len(self.states))
            elif part.startswith("{"):
                least, most = map(int, part.strip("{}").split("-"))
                end = len(self.states) + most
                self.states += [State(any_word=True, skips=[end] if i >= least else []) for i in range(most)]
            else:
                self.states.append(State(word=part.encode()))
        for i, state in enumerate(self.states):
            if state.word is None and not state.any_word:
                state.skips.append(i + 1)  # into the optional region
        self.first = {self.states[i].word for i in self._reach({0}) if i < len(self.states)} - {None}

    def _reach(self, at: set[int]) -> set[int]:
        todo = list(at)
        while todo:
            i = todo.pop()
            more = [j for j in self.states[i].skips if j not in at] if i < len(self.states) else []
            at.update(more)
            todo += more
        return at

    def end(self, words: list[bytes], start: int) -> int | None:
        """Where the longest match from ``start`` ends; None if there is none."""
        at, i, found = self._reach({0}), start, None
        while at:
            if len(self.states) in at:
                found = i
            if i == len(words):
                break
            at = self._reach({j + 1 for j in at if j < len(self.states) and (self.states[j].any_word or self.states[j].word == words[i])})
            i += 1
        return found


def license_places(text: Column, notices: list[tuple[str, str]] = NOTICES, phrases: list[tuple[str, str]] = PHRASES) -> Column:
    """Struct of ``n_words`` and ``places``: ``label``, ``start``, ``words`` and ``notice`` of each match.

    ``start`` counts words from 0.  ``notice`` is false for a mere name of a licence.  Overlapping
    matches all count.  Null and empty texts have no words.
    """
    templates = [(label, notice, Template(text)) for notice, listed in ((False, phrases), (True, notices)) for label, text in listed]
    first = frozenset(w for _, _, t in templates for w in t.first)

    @F.pandas_udf("n_words long, places array<struct<label:string,start:long,words:int,notice:boolean>>")
    def found(texts: pd.Series) -> pd.DataFrame:
        counts, places = [], []
        for text in texts:
            words = (text or "").encode().translate(WORD_BYTES).split()
            starts = [] if first.isdisjoint(words) else [i for i, w in enumerate(words) if w in first]
            counts.append(len(words))
            places.append([
                {"label": label, "start": i, "words": end - i, "notice": notice}
                for i in starts for label, notice, template in templates
                if words[i] in template.first and (end := template.end(words, i)) is not None])
        return pd.DataFrame({"n_words": pd.Series(counts, dtype="int64"), "places": pd.Series(places, dtype=object)})

    return found(text)


def license_scan(docs: DataFrame) -> DataFrame:
    """Licences by document, one row per input row.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (places of a licence's name), ``first_word`` and
    ``last_word`` (the least and greatest of their starts, else null), ``base_labels`` and ``labels``
    (with those of notices; both distinct, sorted, joined by commas), ``score`` (1 with a notice,
    0.5 with a name only, else 0) and ``places`` (all matches).
    """
    places, base = F.col("found.places"), F.filter("found.places", lambda p: ~p["notice"])
    listed = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda p: p["label"]))), ",")
    starts = F.transform(base, lambda p: p["start"])
    return docs.select("doc_id", license_places(F.col("text")).alias("found")).select(
        "doc_id", "found.n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(base).alias("base_labels"), listed(places).alias("labels"),
        F.when(F.exists(places, lambda p: p["notice"]), 1.0).when(F.size(places) > 0, 0.5).otherwise(0.0).alias("score"),
        places.alias("places"),
    )
