"""Secret scans: fixed patterns, and strings that look random rather than named.

Beside three fixed patterns, every token of 16 characters or more is scored by
two character Markov models, one of random strings and one of ordinary
identifiers.  A token is reported when the random model explains it better by a
clear margin.
"""

from __future__ import annotations

import argparse
import builtins
import calendar
import datetime
import decimal
import logging
import os
import re
import shutil
import signal
import socket
import ssl
import string
import subprocess
import threading
import urllib.request
from base64 import b32encode, b64encode
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.batches import bound_batches, pieces
from tideline.llm.language import sampled

KINDS = ("assign", "access", "hex", "random")
TRAINING_TEXTS = 20_000
RULED_LINES = [sign * 16 for sign in "-=_/+"]
BACKOFF = 5         # weight of single characters, in pairs seen
MIN_MARGIN = 1.2    # log-likelihood ratio per character; held-out names stay below it
RESULT = ("doc_id long, n_assign long, n_access long, n_hex long, n_random long, "
          "found array<struct<kind: string, start: int, end: int>>")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

# names that programmers chose, as the texts may hold none
PROGRAM_NAMES = sorted({name for module in (argparse, builtins, calendar, datetime, decimal, logging, os, shutil, signal, socket,
                                            ssl, string, subprocess, threading, urllib.request) for name in dir(module)})

ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-."
_CODES = np.full(128, len(ALPHABET), np.int64)
_CODES[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))
_STATES = len(ALPHABET) + 1


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of the fixed patterns, by start and then kind; offsets count code points."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    for token in _TOKEN.finditer(text):
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text, token.start(), token.end())]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


@dataclass
class RandomnessModel:
    """Log-likelihood ratio of every pair of characters: random string against identifier."""

    ratio: np.ndarray

    def margin(self, token: str) -> float:
        """Mean ratio per character of ``token``; above 0 it looks random."""
        codes = _CODES[np.minimum(np.frombuffer(token.encode("utf-32-le"), np.uint32), 127)]
        return float(self.ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0

    def spans(self, text: str, known: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
        """Random-looking tokens of ``text`` that overlap none of the ``known`` spans."""
        found = []
        for m in _TOKEN.finditer(text):
            if any(start < m.end() and m.start() < end for start, _, end in known):
                continue
            if self.margin(m.group()) >= MIN_MARGIN:
                found.append((m.start(), "random", m.end()))
        return found


def random_strings(seed: str) -> list[str]:
    """Random strings as keys are written: a digest in four alphabets."""
    digest = sha256(seed.encode()).digest()
    base32 = b32encode(digest).decode().rstrip("=")
    return [digest.hex(), base32, base32.lower(), b64encode(digest).decode().rstrip("=")]


def identifiers(words: list[str]) -> list[str]:
    """Names as people make them up: neighbouring words joined in the usual ways, some with a number or a version."""
    names, start = [], 0
    while start < len(words):
        size = 2 + len(names) % 3
        part = words[start:start + size]
        joint = ("_", "-", "/", "", ".", "=")[len(names) % 6]
        name = joint.join(part) if joint else part[0] + "".join(word.capitalize() for word in part[1:])
        number = ("", "", f"{joint}{len(words)}", f"{joint}v{start % 12}{joint}{size}", f"{joint}{1990 + start % 50}-{1 + start % 12:02d}")
        name += number[len(names) % 7 % 5]
        names.append(name.upper() if len(names) % 11 == 0 else name)
        start += size
    return names


def labelled_tokens(docs: DataFrame) -> DataFrame:
    """``token, secret`` samples: random strings and matches of the fixed patterns, and ordinary names.

    Names are the words of the texts and those of programs, alone and joined, and ruled lines.  Reads
    about ``TRAINING_TEXTS`` texts at most, chosen by a hash of the id.
    """
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            tokens, secret = [], []
            for text in batch.column("text").to_pylist():
                end, words, keys = 0, [], random_strings(text)
                for start, _, stop in pattern_spans(text):
                    keys.append(re.split(r"[\s:=\"']+", text[start:stop])[-1])
                    words += text[end:start].split()
                    end = max(end, stop)
                words += text[end:].split()
                start = sum(map(len, keys)) * 7 % len(PROGRAM_NAMES)
                names = PROGRAM_NAMES[start:start + 40]
                names += identifiers([w for word in words if (w := word.strip(",.;:!?()\"'"))]) + identifiers(names) + RULED_LINES
                names += words
                tokens += keys + names
                secret += [True] * len(keys) + [False] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.string()), pa.array(secret, pa.bool_())],
                                             ["token", "secret"])

    rows = sampled(docs.where("text is not null").select("doc_id", "text"), TRAINING_TEXTS)
    return rows.select("text").mapInArrow(run, "token string, secret boolean")


def fit(samples: DataFrame) -> RandomnessModel:
    """Count character pairs of ``samples(token, secret)`` per label and compare their log frequencies.

    Pairs seen rarely back off to the share of their second character; with no
    samples of a label its model is uniform.
    """
    pair = F.transform(F.sequence(F.lit(1), F.length("token") - 1), lambda i: F.substring("token", i, F.lit(2)))
    pairs = samples.where(F.length("token") > 1).select("secret", F.explode(pair).alias("pair"))
    # only pairs of known characters: at most len(ALPHABET) ** 2 rows per label
    pairs = pairs.where(F.col("pair").rlike(r"^[A-Za-z0-9+/_=.\-]{2}$"))
    counts = np.zeros((2, _STATES, _STATES))
    for row in pairs.groupBy("secret", "pair").agg(F.count(F.lit(1)).alias("n")).collect():
        first, second = _CODES[[ord(c) for c in row["pair"]]]
        counts[int(row["secret"]), first, second] += row["n"]
    single = counts.sum(axis=1, keepdims=True) + 1
    single /= single.sum(axis=2, keepdims=True)
    chance = np.log((counts + BACKOFF * single) / (counts.sum(axis=2, keepdims=True) + BACKOFF))
    return RandomnessModel(chance[1] - chance[0])


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """The spans found in every whole text of ``docs(doc_id, text)``, with counts per kind.

    Returns one row per input row: ``doc_id``, ``n_assign``, ``n_access``,
    ``n_hex``, ``n_random`` and ``found``, the spans by start and then kind.
    Offsets count code points and the end is exclusive; null is an empty text.
    """
    bound_batches(docs.sparkSession)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                known = pattern_spans(text or "")
                extra = model.spans(text or "", known)
                rows.append(sorted(known + extra, key=lambda s: (s[0], KINDS.index(s[1]))) if extra else known)
            counts = [pa.array([sum(s[1] == kind for s in row) for row in rows], pa.int64()) for kind in KINDS]
            found = pa.array([[{"kind": k, "start": a, "end": b} for a, k, b in row] for row in rows], pa.list_(span))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, found],
                                             ["doc_id", *[f"n_{k}" for k in KINDS], "found"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, RESULT)
