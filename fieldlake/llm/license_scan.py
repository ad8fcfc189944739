"""Licence notices found by templates with optional and replaceable wording.

A template is plain wording with two kinds of markup: ``[[ ... ]]`` may be left
out, and ``{n}`` stands for one to n words of any kind. Each template becomes a
small automaton over words; a text is accepted wherever all mandatory words
stand in order, exactly. Case and punctuation never count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fieldlake.llm.corpus import read_documents

# Names by which texts mention a licence.
NAME_TEMPLATES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

_GNU_TERMS = (
    "under the terms [[and conditions]] of the gnu {name} [[{{1}}]] [[as published by the free software foundation [[inc]]]] "
    "[[either]] version {{1}}"
)
_GNU_VERSION_FIRST = "under the terms [[and conditions]] of version {{1}} [[{{1}}]] of the gnu {name}"
_GNU_TEXT = "gnu {name} version {{2}} {{3}} copyright {{4}} free software foundation"
_GNU_LICENSES = (
    ("gpl", "general public license"),
    ("lgpl", "lesser general public license"),
    ("lgpl", "library general public license"),
    ("agpl", "affero general public license"),
)
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")
_CC_LICENSES = (
    ("cc-by", "attribution"),
    ("cc-by-sa", "attribution share alike"),
    ("cc-by-sa", "attribution sharealike"),
    ("cc-by-nd", "attribution noderivatives"),
    ("cc-by-nd", "attribution noderivs"),
    ("cc-by-nc", "attribution noncommercial"),
    ("cc-by-nc", "attribution non commercial"),
    ("cc-by-nc-sa", "attribution noncommercial sharealike"),
    ("cc-by-nc-nd", "attribution noncommercial noderivatives"),
    ("cc-by-nc-nd", "attribution noncommercial noderivs"),
)
# Identifiers of one-line headers, alone or as a further choice after "or".
_IDENTIFIERS = (
    ("gpl-notice", "gpl"),
    ("lgpl-notice", "lgpl"),
    ("agpl-notice", "agpl"),
    ("apache-2.0-notice", "apache 2.0"),
    ("mit-notice", "mit"),
    ("bsd-notice", "bsd"),
    ("isc-notice", "isc"),
    ("mpl-notice", "mpl"),
)

# Whole notices, which grant the licence: headers of files, and the licences' own words.
NOTICE_TEMPLATES = (
    ("gpl-notice", "licensed under the gnu general public license [[as published by the free software foundation]] "
                   "version {1} [[or [[at your option]] any later version]]"),
    *((f"{label}-notice", _GNU_TERMS.format(name=name)) for label, name in _GNU_LICENSES),
    *((f"{label}-notice", _GNU_VERSION_FIRST.format(name=name)) for label, name in _GNU_LICENSES),
    *((f"{label}-text", _GNU_TEXT.format(name=name)) for label, name in _GNU_LICENSES),
    ("apache-2.0-notice", "licensed under the apache license version 2.0"),
    ("apache-2.0-notice", "licenses this {1} to you under the apache license version 2.0"),
    ("apache-2.0-text", "apache license version 2.0 january 2004 [[{5}]] terms and conditions for use reproduction "
                        "and distribution"),
    *((f"{label}-notice", f"licensed under [[a]] [[the]] [[creative commons]] {label.replace('-', ' ')} {version}")
      for label in dict(_CC_LICENSES) for version in _CC_VERSIONS),
    *((f"{label}-notice", f"licensed under [[a]] [[the]] creative commons {name} {version}")
      for label, name in _CC_LICENSES for version in _CC_VERSIONS),
    ("cc0-notice", "extent possible under law {12} waived all copyright and related or neighboring rights"),
    ("mit-notice", "released under the mit license"),
    ("mit-notice", "licensed under the mit license"),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of {6} "
                 "[[and associated documentation files {4}]] to deal in {4} without restriction"),
    ("bsd-notice", "licensed under [[the]] [[{2}]] bsd [[{2}]] license"),
    ("bsd-notice", "governed by a bsd [[style]] license"),
    ("bsd-text", "redistribution and use [[of {6}]] in source and binary forms with or without modification are "
                 "permitted [[subject to the limitations in the disclaimer below]] provided that the following "
                 "conditions are met"),
    ("isc-notice", "licensed under the isc license"),
    ("isc-text", "permission to use copy modify [[and]] [[or]] distribute this software [[and its documentation]] for any "
                 "purpose with or without fee is hereby granted provided that the above copyright notice and this "
                 "permission notice appear in all copies"),
    ("0bsd-text", "permission to use copy modify [[and]] [[or]] distribute this software for any purpose with or without "
                  "fee is hereby granted the software is provided as is"),
    ("mpl-notice", "subject to the terms of the mozilla public license [[v]] [[version]] 2.0"),
    ("mpl-notice", "subject to the mozilla public license version {1}"),
    ("epl-notice", "available under the terms of the eclipse public license [[v]] [[version]] {1}"),
    ("boost-notice", "distributed under the boost software license version 1.0"),
    ("zlib-text", "permission is granted to anyone to use this software for any purpose including commercial "
                  "applications and to alter it and redistribute it freely"),
    ("unlicense-text", "unencumbered software released into the public domain"),
    *((label, f"spdx license identifier [[{{5}} or]] {name}") for label, name in _IDENTIFIERS),
)

# Digits, a-z and everything beyond ASCII, in UTF-8.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_MARKUP = re.compile(r"\[\[|\]\]|\{\d+\}|[^\[\]{}\s]+")
_ANY = None

RESULT = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double"
)


def words_of(text: str) -> list[bytes]:
    """Words of a text, A-Z lower-cased, as UTF-8."""
    return _WORD.findall(text.encode("utf-8", "surrogatepass").lower())


class Automaton:
    """A template as states over words.

    ``steps[s]`` maps a word (or ``None``: any word) to the states it leads to;
    a state's own free moves are already followed.
    """

    def __init__(self, template: str):
        self.moves: list[list[tuple[bytes | None, int]]] = [[]]
        self.free: list[set[int]] = [set()]
        last, opened = 0, []
        for token in _MARKUP.findall(template):
            if token == "[[":
                opened.append(last)
            elif token == "]]":
                self.free[opened.pop()].add(last)
            elif token[0] == "{":
                ends = []
                for _ in range(int(token[1:-1])):
                    last = self._step(last, _ANY)
                    ends.append(last)
                for state in ends[:-1]:
                    self.free[state].add(last)
            else:
                for word in words_of(token):
                    last = self._step(last, word)
        self.last = last
        self.start = self._reached({0})
        if last in self.start:
            raise ValueError(f"the template has no mandatory word: {template}")

    def _step(self, state: int, word: bytes | None) -> int:
        self.moves.append([])
        self.free.append(set())
        self.moves[state].append((word, len(self.moves) - 1))
        return len(self.moves) - 1

    def _reached(self, states: set[int]) -> frozenset[int]:
        reached, new = set(states), list(states)
        while new:
            more = self.free[new.pop()] - reached
            reached |= more
            new += more
        return frozenset(reached)

    def first_words(self) -> set[bytes | None]:
        return {word for state in self.start for word, _ in self.moves[state]}

    def accepts(self, words: list[bytes], at: int) -> bool:
        """Whether the wording stands in ``words`` from ``at`` on."""
        states = self.start
        for i in range(at, len(words)):
            states = self._reached(
                {to for s in states for word, to in self.moves[s] if word is _ANY or word == words[i]}
            )
            if not states:
                return False
            if self.last in states:
                return True
        return False


class _Scanner:
    def __init__(self, names, notices):
        self.by_word: dict[bytes, list[tuple[str, bool, Automaton]]] = {}
        for is_name, templates in ((True, names), (False, notices)):
            for label, template in templates:
                automaton = Automaton(template)
                for word in automaton.first_words():
                    if word is _ANY:
                        raise ValueError(f"a template must begin with a word: {template}")
                    self.by_word.setdefault(word, []).append((label, is_name, automaton))

    def scan(self, text: str | None) -> tuple:
        words = words_of(text) if text else []
        places, base, labels, noticed = [], set(), set(), False
        if not self.by_word.keys().isdisjoint(words):
            for i, word in enumerate(words):
                for label, is_name, automaton in self.by_word.get(word, ()):
                    if automaton.accepts(words, i):
                        labels.add(label)
                        if is_name:
                            places.append(i)
                            base.add(label)
                        else:
                            noticed = True
        score = 1.0 if noticed else 0.5 if places else 0.0
        first, last = (places[0], places[-1]) if places else (None, None)
        return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score


def scan_licenses(documents: DataFrame, names=NAME_TEMPLATES, notices=NOTICE_TEMPLATES) -> DataFrame:
    """Licences named or granted in each text, one row per row of ``documents``.

    ``n_base``, ``first_word`` and ``last_word`` tell how often and where names
    stand (words counted from 0; null if nowhere). ``labels`` also holds those
    of accepted notices. ``score`` is 1 for a notice, 0.5 for a mere name and 0
    for neither. A null text counts as empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(names, notices)
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        for batch in batches:
            found = [scanner.scan(text.as_py()) for text in batch.column(1)]
            arrays = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["doc_id", *columns])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, {RESULT}")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence names and notices in every document."""
    return scan_licenses(read_documents(spark, tables))
