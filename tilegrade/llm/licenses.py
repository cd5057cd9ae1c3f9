"""Licence statements in text, found with token automata compiled from template markup.

A template is the licence's wording in lower-case words. ``[...]`` encloses words that may be
missing, ``(...|...)`` encloses wordings one of which must stand there, and ``{n}`` stands for up
to ``n`` words that may be anything, such as a holder's name.
All other words must stand there exactly, one after another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilegrade.llm.tables import map_batches, text_or_empty
from tilegrade.llm.words import row_slices, separators, text_bytes, word_hashes, word_spans

#: Short phrases that name a licence.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
#: How the short licences begin. Other licences begin like that too, and go on with conditions of their own.
MIT_OPENING = (
    "permission is hereby granted free of charge to any person obtaining a copy of this {3} and associated documentation files [the {2}] "
    "to deal in the {2} without restriction"
)
BSD_OPENING = "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
ISC_OPENING = "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted"
#: "As is", in plain or typographic quotation marks.
AS_IS = "(as is|“as is”)"

#: Longer wordings with optional and replaceable parts: the short licences whole, and notices that name a licence.
TEMPLATES = (
    (
        "mit",
        f"{MIT_OPENING} including without limitation the rights to use copy modify merge publish distribute sublicense and [or] sell copies of the {{2}} "
        "and to permit persons to whom the {2} is furnished to do so subject to the following conditions "
        "the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or substantial portions of the {2} "
        f"the {{2}} is provided {AS_IS} without warranty of any kind express or implied including but not limited to the warranties of merchantability "
        "fitness for a particular purpose and (noninfringement|non infringement) in no event shall {12} be liable for any claim damages or other liability "
        "whether in an action of contract tort or otherwise arising from out of or in connection with the {2} or the use or other dealings in the software",
    ),
    (
        "bsd",
        f"{BSD_OPENING} {{1}} redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
        "{1} redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
        "in the documentation and or other materials provided with the distribution "
        "[{1} all advertising materials mentioning features or use of this software must display the following {1} this product includes software developed by {16}] "
        "[{1} neither the name of {12} nor the names of {3} contributors may be used to endorse or promote products derived from this software without specific prior written permission] "
        "[{1} the name of {12} may not be used to endorse or promote products derived from this software without specific prior written permission] "
        f"this software is provided by {{12}} {AS_IS} and any express or implied warranties including but not limited to the implied warranties of merchantability "
        "and fitness for a particular purpose are disclaimed in no event shall {12} be liable for any direct indirect incidental special exemplary or consequential damages "
        "including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption "
        "however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise "
        "arising in any way out of the use of this software even if advised of the possibility of such damage",
    ),
    (
        "isc",
        f"{ISC_OPENING} provided that the above copyright notice and this permission notice appear in all copies "
        f"the software is provided {AS_IS} and {{12}} disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness "
        "in no event shall {12} be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits "
        "whether in an action of contract negligence or other tortious action arising out of or in connection with the use or performance of this software",
    ),
    ("mit-opening", MIT_OPENING),
    ("bsd-opening", BSD_OPENING),
    ("isc-opening", ISC_OPENING),
    ("apache-2", "licensed under the apache license version 2 [0] [the license] you may not use this file except in compliance with the license"),
    ("gpl-2", "gnu general public license [as published by the free software foundation either] version 2"),
    ("gpl-3", "gnu general public license [as published by the free software foundation either] version 3"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl-3", "gnu affero general public license [as published by the free software foundation either] version 3"),
    ("mpl-2", "subject to the terms of the mozilla public license [v] [version] 2 0"),
    ("cc-by", "[creative commons] attribution {2} international [public] license"),
    ("cc-by-sa", "cc by sa"),
    ("cc0", "cc0 1 0 [universal]"),
    ("all-rights-reserved", "copyright {8} all rights reserved"),
)

#: Everything but digits, lower-case letters and non-ASCII characters.
NOT_WORD = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


class TokenAutomaton:
    """Accepts the word sequences that a template describes."""

    def __init__(self, label: str, template: str):
        self.label, self.required = label, 0
        self.moves: list[dict[bytes | None, int]] = [{}]
        self.skips: list[set[int]] = [set()]
        opened: list[list[int]] = []  # where each open bracket began, and where its wordings so far ended
        for part in re.findall(r"[\[\]()|]|\{\d+\}|[^\s\[\](){}|]+", template):
            if part in "[(":
                opened.append([len(self.moves) - 1])
            elif part == "]":
                self.skips[opened.pop()[0]].add(len(self.moves) - 1)
            elif part == "|":
                opened[-1].append(len(self.moves) - 1)
                self._add_state()
                self.skips[opened[-1][0]].add(len(self.moves) - 1)
            elif part == ")":
                for end in opened.pop()[1:]:
                    self.skips[end].add(len(self.moves) - 1)
            elif part[0] == "{":
                free, first = int(part[1:-1]), len(self.moves) - 1
                for _ in range(free):
                    self._step(None)
                for state in range(first, first + free):
                    self.skips[state].add(first + free)
            else:
                self._step(part.encode())
                self.required += not opened
        self.starts = {word for state in self._reach({0}) for word in self.moves[state] if word}

    def _step(self, word: bytes | None) -> None:
        self.moves[-1][word] = len(self.moves)
        self._add_state()

    def _add_state(self) -> None:
        self.moves.append({})
        self.skips.append(set())

    def _reach(self, states: set[int]) -> set[int]:
        """The states and those reached from them without a word."""
        found, ahead = set(states), list(states)
        while ahead:
            new = self.skips[ahead.pop()] - found
            found |= new
            ahead += new
        return found

    def accepts(self, words: Iterator[bytes]) -> bool:
        """Whether the template's wording stands at the start of ``words``."""
        states = self._reach({0})
        for word in words:
            states = self._reach({self.moves[s][key] for s in states for key in (word, None) if key in self.moves[s]})
            if not states or len(self.moves) - 1 in states:
                break
        return len(self.moves) - 1 in states


SCAN = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


def scan_licenses(docs: DataFrame, phrases=PHRASES, templates=TEMPLATES) -> DataFrame:
    """Licence labels of every whole text.

    Words are runs of digits, letters and non-ASCII characters, lower-cased. Returns per row
    ``doc_id``, ``n_words``, the number of places where one of the ``phrases`` stands (``n_base``)
    with the smallest and largest word they start at, their labels, all labels including those of
    ``templates``, and a score from 0 to 1 that grows with the number of fixed words in the longest
    wording found. Rows are worked on alone, without a shuffle; other columns are not read. Null and
    empty texts have no words and no labels (an empty string), repeated rows give repeated results.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [(TokenAutomaton(*t), base) for group, base in ((phrases, True), (templates, False)) for t in group]
        starts = sorted({word for automaton, _ in automata for word in automaton.starts})
        joined = np.frombuffer(b"".join(starts), np.uint8)
        ends = np.cumsum([len(word) for word in starts])
        wanted = word_hashes(joined, ends - [len(word) for word in starts], ends)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            rows = []
            for low, high in row_slices(offsets):
                part = data[offsets[low] : offsets[high]]
                begin, end, first = word_spans(part, offsets[low : high + 1] - offsets[low], NOT_WORD)
                found: dict[int, list[tuple[int, TokenAutomaton, bool]]] = {}
                places = np.flatnonzero(np.isin(word_hashes(part, begin, end), wanted))
                owners = np.searchsorted(first, places, "right") - 1
                for at, row in zip(places.tolist(), owners.tolist(), strict=True):
                    word = part[begin[at] : end[at]].tobytes()
                    for automaton, base in automata:
                        if word in automaton.starts and automaton.accepts(part[begin[i] : end[i]].tobytes() for i in range(at, first[row + 1])):
                            found.setdefault(row, []).append((at - int(first[row]), automaton, base))
                for row in range(high - low):
                    hits = found.get(row, [])
                    base = [at for at, _, is_base in hits if is_base]
                    labels = [",".join(sorted({a.label for _, a, b in hits if b or more})) for more in (False, True)]
                    score = 1 - 0.7 ** max((a.required for _, a, _ in hits), default=0)
                    rows.append((int(first[row + 1] - first[row]), len(base), min(base, default=None), max(base, default=None), *labels, score))
            kinds = (*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64())
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else []
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [field.split()[0] for field in SCAN.split(", ")])

    return map_batches(docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")), scan, SCAN)
