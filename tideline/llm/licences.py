"""Licence scans by canonical digest lookup.

A text and each of its lines are brought to one canonical form (case,
punctuation, copyright notices and equivalent spellings removed), hashed, and the
digests joined to those of known licence texts.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words with the same meaning in licence texts: a part that every match holds, pattern and canonical spelling.  The last
# three leave out who is named.
SPELLINGS = (
    ("licence", r"\blicence(s|d)?\b", "license$1"),
    ("licen", r"\bsub ?licen[sc]e\b", "sublicense"),
    ("commercial", r"\bnon ?commercial\b", "noncommercial"),
    ("infringement", r"\bnon ?infringement\b", "noninfringement"),
    ("copyright", r"\bcopyright (holder|owner)s?\b", "copyright holder"),
    ("https", r"\bhttps\b", "http"),
    ("neither the name", r"\bneither the names? .{1,120}? nor the names? of .{1,80}? may be used\b", "neither name may be used"),
    ("software is provided by", r"\bsoftware is provided by .{1,120}? as is\b", "software is provided as is"),
    ("in no event", r"\bin no event (shall|will) .{1,120}? be (held )?liable\b", "in no event liable"),
)

# How a notice of copyright goes on: with a year or its placeholder, a sign, or a holder's name.  Licence wording that
# only speaks of copyright ("copyright notice", "COPYRIGHT HOLDERS") has none of these.
_YEAR = r"(?:[\[<{(]?(?:19|20)\d\d|[\[<{(](?:year|yyyy))\b"
_HOLDER = r"(?-i:Copyright[ \t]+(?!Act|Holder|Interest|Law|Licen|Notice|Owner|Right|Statement|Treat)(?:by |the )?\p{Lu})"
# Names to fill in, which may run on to the next line.
_BLANKS = (r"\s+(?:\(c\)\s+)?(?:_+\s+_+|[\[<{]?(?:year|yyyy|19yy|19xx)[\]>}]?\s+"
           r"[\[<{]?(?:name\s+of\s+(?:author|copyright\s+owner)|your\s+name)\b)")
# A notice ends with its line, or where the licence begins on the same line.
_OPENINGS = (r"permission\s+is\s+(?:hereby\s+)?granted|permission\s+to\s+use|redistribution\s+and\s+use"
             r"|this\s+software\s+is\s+provided|this\s+is\s+free\s+and|everyone\s+is\s+permitted"
             r"|(?:licensed|released|distributed)\s+under")
COPYRIGHT_NOTICE = (
    rf"(?im)\bcopyright{_BLANKS}"
    r"|\bcopyright\s+\(c\)(?s:.{1,250}?)(?=\beveryone\s+is\s+permitted\s+to\s+copy)"
    rf"|(?:\bcopyright[ \t:]*(?:\(c\)|©|{_YEAR})|^[ \t#/*;-]*(?:©|\(c\)[ \t]*{_YEAR}|{_HOLDER})).*?(?={_OPENINGS}|$)"
    r"|\ball\s+rights\s+reserved\b")

# Sentences by which works name their licence.
NOTICES = tuple(f"{work}{verb} under {article}{{}}" for work in ("", "This project is ", "This software is ", "This work is ")
                for verb in ("licensed", "released", "distributed") for article in ("", "the "))
_APPENDIX = "END OF TERMS AND CONDITIONS"


def _known_licences() -> Iterator[tuple[str, str]]:
    """Licence id and text of all that ``known_licences.jsonl`` lists.

    Each line there has a ``licence`` id and its ``spdx`` ids, and may have full
    ``texts``, the ``titles`` they may carry, ``names`` for use in a notice and
    whole ``notices``.
    """
    lines = files("tideline.llm").joinpath("known_licences.jsonl").read_text("utf-8").splitlines()
    for entry in map(json.loads, lines):
        texts = entry.get("texts", []) + entry.get("notices", [])
        for text in entry.get("texts", []):
            texts += [f"{title}\n{text}" for title in entry.get("titles", [])]
            terms, end, _ = text.partition(_APPENDIX)
            texts += [terms, terms + end] if end else []
        texts += [notice.format(name) for name in entry.get("names", []) for notice in NOTICES]
        texts += [f"SPDX-License-Identifier: {name}" for name in entry["spdx"]]
        yield from ((entry["licence"], text) for text in texts)


# Licence id and text: full texts, and the notices by which works name a licence.
KNOWN_LICENCES = tuple(_known_licences())


def _respelled(part: str, pattern: str, spelling: str) -> Callable[[Column], Column]:
    return lambda text: F.when(text.contains(part), F.regexp_replace(text, pattern, spelling)).otherwise(text)


def canonical(text: Column) -> Column:
    """``text`` without copyright notices, case, punctuation and spelling differences; null stays null.

    Patterns run only on texts that hold a part every match has, as plain search is much cheaper.
    """
    def without_notices(both: Column) -> Column:
        lower = both["lower"]
        signs = lower.contains("copyright") | lower.contains("(c)") | lower.contains("©") | lower.contains("reserved")
        return F.when(signs, F.lower(F.regexp_replace(both["text"], COPYRIGHT_NOTICE, " "))).otherwise(lower)

    # a lambda's argument is computed once, however often its body names it
    out = F.transform(F.array(F.struct(text.alias("text"), F.lower(text).alias("lower"))), without_notices)[0]
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))
    for part, pattern, spelling in SPELLINGS:
        out = F.transform(F.array(out), _respelled(part, pattern, spelling))[0]
    return out


def digest(text: Column) -> Column:
    return F.sha2(canonical(text).cast("binary"), 256)


def licence_digests(licences: DataFrame) -> DataFrame:
    """``licence, licence_digest`` once for each different text of ``licences(licence, text)``."""
    known = licences.where(F.length(canonical(F.col("text"))) > 0)
    return known.groupBy(digest(F.col("text")).alias("licence_digest")).agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, licences: DataFrame | None = None) -> DataFrame:
    """The known licences that each text of ``docs(doc_id, text)`` is, or holds as a line of its own.

    Returns one row per input row: ``doc_id``; ``licence``, set when the whole
    text is a licence; and ``licences``, the sorted ids of all matches.  Null
    and empty texts match nothing.  ``licences(licence, text)`` defaults to
    ``KNOWN_LICENCES``.
    """
    if licences is None:
        licences = docs.sparkSession.createDataFrame(KNOWN_LICENCES, "licence string, text string")
    known = licence_digests(licences)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # the text itself comes first, its lines after it
    parts = F.when(F.contains("text", F.lit("\n")), F.concat(F.array("text"), F.split("text", "\n"))).otherwise(
        F.array("text"))
    parts = rows.select("doc_id", F.posexplode(parts).alias("at", "part"))
    hits = parts.select("doc_id", "at", digest(F.col("part")).alias("licence_digest")).join(
        F.broadcast(known), "licence_digest")
    found = hits.groupBy(F.col("doc_id").alias("hit_id")).agg(
        F.min(F.when(F.col("at") == 0, F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set("licence")).alias("licences"))
    return rows.select("doc_id").join(found, F.equal_null("doc_id", "hit_id"), "left").select(
        "doc_id", "licence", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"))
