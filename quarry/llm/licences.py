"""Licence notices in documents, found as word sets that are nearly contained in a block of text.

A block is as many consecutive words as a template has. It matches if it holds at least nine
tenths of the template's distinct words, so short notices need all of theirs. The join is exact:

* Prefix filter: template words are ordered by how often the whole corpus uses them. A matching
  block can lack a tenth of them at most, so it holds one of the rarest few; only the
  surroundings of those words are looked at.
* Length filter: a document with fewer words than must be shared is left out.
* Positional filter: a rare word counts only if enough other words of the template stand within a
  block's reach of it.

For what is left, the number of distinct template words is computed for every block by one
running sum. Phrases have to stand word for word in addition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import common, rolling

LEAST_SHARE = 0.9


class Template(NamedTuple):
    label: str
    text: str
    phrase: bool = False  # the words have to stand in this order


PHRASES = (
    Template("cc-by", "cc by", phrase=True),
    Template("gpl", "general public license", phrase=True),
    Template("reserved", "all rights reserved", phrase=True),
)

#: Notices that the public licences ask to be placed in files, and short statements of them.
NOTICES = (
    Template("mit", "released under the MIT License"),
    Template("mit", "licensed under the MIT License"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files, to deal in the Software without restriction"),
    Template("apache", "licensed under the Apache License, Version 2.0"),
    Template("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                       "distributed on an AS IS BASIS, without warranties or conditions of any kind"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                    "that the following conditions are met"),
    Template("gpl-notice", "licensed under the GNU General Public License"),
    Template("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                           "General Public License as published by the Free Software Foundation"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-nd", "CC BY-ND"),
)

PLACE = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("share", pa.float64())])
FOUND = ("doc_id bigint, n_words bigint, places array<struct<label: string, phrase: boolean, start: bigint, share: double>>")


def _hashes(texts: list[str]) -> list[np.ndarray]:
    """Hashed words of each text."""
    (_, _, data, offsets), = rolling.pieces(pa.array(texts), 1 << 62)
    words, first = rolling.words(rolling.LOWER[data], offsets, rolling.ALPHANUMERIC)
    return [words[a:b] for a, b in zip(first, first[1:])]


class Index:
    """The templates with their words in corpus order, and the join of texts with them."""

    def __init__(self, templates: tuple[Template, ...], counts: dict[int, int]):
        self.templates = templates
        words = _hashes([t.text for t in templates])
        self.words = np.unique(np.concatenate(words))
        frequency = np.array([counts.get(int(w.astype(np.int64)), 0) for w in self.words])
        rank = np.empty(len(self.words), np.int64)
        rank[np.lexsort((self.words, frequency))] = np.arange(len(self.words))
        self.sequences = [np.searchsorted(self.words, w) for w in words]
        self.members, self.rare, self.needed = [], [], []
        for sequence in self.sequences:
            own = np.unique(sequence)
            own = own[np.argsort(rank[own])]
            least = len(own) if len(own) < 10 else int(np.ceil(LEAST_SHARE * len(own)))
            self.needed.append(least)
            self.members.append(np.isin(np.arange(len(self.words)), own))
            self.rare.append(np.isin(np.arange(len(self.words)), own[:len(own) - least + 1]))

    def find(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(text, template, start, share) of every match; neighbouring blocks that match count once, at the best."""
        known = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        at = np.flatnonzero(self.words[known] == words)
        word = known[at]
        counts = np.diff(first)
        for t, sequence in enumerate(self.sequences):
            size, least = len(sequence), self.needed[t]
            seeds = at[self.rare[t][word]]
            if not len(seeds):
                continue
            mine = self.members[t][word]
            own, which = at[mine], word[mine]
            seeds = seeds[counts[np.searchsorted(first, seeds, "right") - 1] >= least]
            seeds = seeds[np.searchsorted(own, seeds + size) - np.searchsorted(own, seeds - size, "right") >= least]
            if not len(seeds):
                continue
            near = np.searchsorted(seeds, own + size) > np.searchsorted(seeds, own - size, "right")
            own, which = own[near], which[near]
            yield from self._blocks(t, own, which, first, known, words)

    def _blocks(self, t: int, own: np.ndarray, which: np.ndarray, first: np.ndarray, known: np.ndarray,
                words: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Matches among the blocks that hold these places of template words."""
        sequence, least = self.sequences[t], self.needed[t]
        size = len(sequence)
        text = np.searchsorted(first, own, "right") - 1
        # A word counts for the blocks that begin after its last occurrence, up to itself.
        order = np.lexsort((own, which))
        last = np.full(len(own), -1)
        same = which[order][1:] == which[order][:-1]
        last[order[1:][same]] = own[order[:-1][same]]
        begins = np.maximum(np.maximum(last + 1, own - size + 1), first[text])
        points, back = np.unique(np.concatenate([begins, own + 1]), return_inverse=True)
        shared = np.cumsum(np.bincount(back[:len(own)], minlength=len(points)) - np.bincount(back[len(own):], minlength=len(points)))
        hits = np.flatnonzero(shared >= least)
        if self.templates[t].phrase:
            starts = np.concatenate([np.arange(points[k], points[k + 1]) for k in hits] or [np.zeros(0, np.int64)])
            starts = starts[starts + size <= first[np.searchsorted(first, starts, "right")]]
            ordered = np.ones(len(starts), bool)
            for k, wanted in enumerate(sequence):
                ordered &= words[starts + k] == self.words[wanted]
            found = [(s, 1.0) for s in starts[ordered].tolist()]
        else:
            runs = np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1) if len(hits) else []
            best = [run[np.argmax(shared[run])] for run in runs]
            found = [(int(points[k]), float(shared[k] / len(np.unique(sequence)))) for k in best]
        for start, share in found:
            owner = int(np.searchsorted(first, start, "right")) - 1
            yield owner, t, start - int(first[owner]), share


def word_counts(docs: DataFrame, templates: tuple[Template, ...]) -> dict[int, int]:
    """How often all documents together use each template word, by the word's hash."""
    wanted = np.unique(np.concatenate(_hashes([t.text for t in templates])))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for _, _, data, offsets in rolling.pieces(batch.column("text")):
                words, _ = rolling.words(rolling.LOWER[data], offsets, rolling.ALPHANUMERIC)
                at = np.minimum(np.searchsorted(wanted, words), len(wanted) - 1)
                totals += np.bincount(at[wanted[at] == words], minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(wanted.astype(np.int64)), pa.array(totals)], names=["word", "n"])

    counts = common.map_arrow(docs.select("text"), count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in counts.collect()}


def find_licences(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """doc_id, n_words and places of every document: label, phrase, start (in words, from 0) and share of the
    template's words, by start. A null text has no words. The templates are a parameter and go to every
    task, so they should stay a list that people maintain."""
    index = Index(templates, word_counts(docs, templates))

    def run(batch: pa.RecordBatch) -> dict:
        n_words, places = [], []
        for row, end, data, offsets in rolling.pieces(batch.column("text")):
            words, first = rolling.words(rolling.LOWER[data], offsets, rolling.ALPHANUMERIC)
            n_words.append(np.diff(first))
            own: list[list] = [[] for _ in range(end - row)]
            for text, t, start, share in index.find(words, first) if len(words) else ():
                own[text].append((start, templates[t].label, templates[t].phrase, share))
            places += [[{"label": label, "phrase": phrase, "start": start, "share": share}
                        for start, label, phrase, share in sorted(found)] for found in own]
        return {"doc_id": batch.column("doc_id"), "n_words": pa.array(np.concatenate(n_words), pa.int64()), "places": pa.array(places, pa.list_(PLACE))}

    return common.map_batches(docs.select("doc_id", "text"), run, FOUND)


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document: the places of the known phrases, and the labels of phrases and notices."""
    found = find_licences(common.documents(spark, data_dir)).withColumn("base", F.expr("filter(places, p -> p.phrase)"))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return found.select("doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"),
                        F.array_min(F.col("base")["start"]).alias("first_word"), F.array_max(F.col("base")["start"]).alias("last_word"),
                        labels(F.col("base")).alias("base_labels"), labels(F.col("places")).alias("labels"),
                        F.coalesce(F.array_max(F.col("places")["share"]), F.lit(0.0)).alias("score"))
