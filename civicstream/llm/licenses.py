"""License statements in texts, by ordered signature rules.

A text is taken as its words, so line breaks, case and punctuation don't
matter. A rule is a pattern over words that begins with a given word. Where
one of these words stands, the rules that begin with it are tried, but only
those whose keyword stands close by. Detections may overlap: one that lies
within another of the same or a higher priority is dropped, so that "BSD
License" within "the original BSD License" doesn't count. All of it is built
from Spark's own functions and runs without a shuffle.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstream.sources.landed import read_table

#: Words that a detection has at most.
REACH = 40
#: Detections whose results are put together at once.
CHUNK = 500

#: Phrases that count wherever they stand, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Names of licenses by label, as patterns over words that begin with a literal word. A tilde stands for "version", "v" or nothing before a number.
NAMES = {
    "0bsd": ["0bsd", "zero clause bsd"],
    "afl-3": ["afl ~3", "academic free license ~3"],
    "agpl-3": ["agpl ~3", "agplv3", "gnu agpl ~3", "gnu affero general public license ~3", "affero general public license ~3"],
    "apache-1.1": ["apache( software)? license ~1 1"],
    "apache-2": ["apache( software)? license ~2", "apache ~2( license)?", "asl ~2"],
    "artistic-2": ["artistic license ~2"],
    "blueoak-1": ["blue oak model license", "blueoak ~1"],
    "bsd": ["bsd license", "bsd style license"],
    "bsd-2-clause": ["bsd 2 clause", "simplified bsd", "freebsd license", "two clause bsd"],
    "bsd-3-clause": ["bsd 3 clause", "new bsd", "modified bsd", "revised bsd", "three clause bsd"],
    "bsd-4-clause": ["bsd 4 clause", "original bsd", "four clause bsd"],
    "bsl-1": ["boost software license", "bsl ~1"],
    "busl-1.1": ["business source license", "busl ~1"],
    "cc-by": ["cc by", "creative commons attribution"],
    "cc-by-nc": ["cc by nc", "creative commons attribution non ?commercial"],
    "cc-by-nc-nd": ["cc by nc nd", "creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?"],
    "cc-by-nc-sa": ["cc by nc sa", "creative commons attribution non ?commercial share ?alike"],
    "cc-by-nd": ["cc by nd", "creative commons attribution no ?deriv(ative)?s?( works)?"],
    "cc-by-sa": ["cc by sa", "creative commons attribution share ?alike"],
    "cc0": ["cc0", "creative commons zero"],
    "cddl-1": ["cddl", "common development and distribution license"],
    "cecill-2": ["cecill ~2"],
    "cpl-1": ["common public license"],
    "epl-1": ["epl ~1", "eclipse public license ~1"],
    "epl-2": ["epl ~2", "eclipse public license ~2"],
    "eupl-1.2": ["eupl ~1 2", "european union public licen[cs]e ~1 2"],
    "gfdl": ["gfdl", "gnu free documentation license"],
    "gpl": ["gpl", "gnu gpl", "gnu general public license"],
    "gpl-2": ["gpl ~2", "gplv2", "gnu gpl ~2", "gnu general public license( as published by the free software foundation)?( either)? ~2"],
    "gpl-3": ["gpl ~3", "gplv3", "gnu gpl ~3", "gnu general public license( as published by the free software foundation)?( either)? ~3"],
    "isc": ["isc license"],
    "lgpl": ["lgpl", "gnu lgpl", "gnu (lesser|library) general public license"],
    "lgpl-2.1": ["lgpl ~2 1", "gnu lgpl ~2 1", "gnu (lesser|library) general public license ~2 1"],
    "lgpl-3": ["lgpl ~3", "lgplv3", "gnu lgpl ~3", "gnu lesser general public license ~3"],
    "lppl-1.3c": ["lppl", "latex project public license"],
    "mit": ["mit license", "expat license", "x11 license"],
    "mpl-1.1": ["mpl ~1 1", "mozilla public license ~1 1"],
    "mpl-2": ["mpl ~2", "mozilla public license ~2"],
    "ms-pl": ["ms pl", "microsoft public license"],
    "ncsa": ["university of illinois ncsa open source license"],
    "odbl-1": ["odbl", "open database license", "open data commons open database license"],
    "ofl-1.1": ["ofl ~1 1", "sil open font license"],
    "openssl": ["openssl license"],
    "osl-3": ["osl ~3", "open software license ~3"],
    "postgresql": ["postgresql license"],
    "psf-2": ["psf license", "python software foundation license"],
    "sspl-1": ["sspl", "server side public license"],
    "unlicense": ["unlicense"],
    "upl-1": ["universal permissive license"],
    "vim": ["vim license"],
    "w3c": ["w3c software( notice and)? license"],
    "wtfpl": ["wtfpl"],
    "zlib": ["zlib license", "zlib libpng license"],
    "zpl-2.1": ["zope public license"],
}
#: Sentences of the licenses themselves and addresses of their texts, by label.
TEXTS = {
    "apache-2": ["apache org licenses license 2 0", "opensource org licenses? apache 2 0"],
    "bsd-2-clause": ["opensource org licenses? bsd 2 clause"],
    "bsd-3-clause": ["opensource org licenses? bsd 3 clause", "neither the name of( [^ ]+){1,12} nor the names of its contributors may be used to endorse"],
    "bsd-4-clause": ["all advertising materials mentioning features or use of this software must display"],
    "bsl-1": ["permission is hereby granted free of charge to any person or organization obtaining a copy", "boost org license 1 0"],
    "cc-by": ["creativecommons org licenses by [1-4]"],
    "cc-by-nc": ["creativecommons org licenses by nc [1-4]"],
    "cc-by-nc-nd": ["creativecommons org licenses by nc nd [1-4]"],
    "cc-by-nc-sa": ["creativecommons org licenses by nc sa [1-4]"],
    "cc-by-nd": ["creativecommons org licenses by nd [1-4]"],
    "cc-by-sa": ["creativecommons org licenses by sa [1-4]"],
    "cc0": ["creativecommons org publicdomain zero"],
    "gpl-2": ["gnu org licenses( old licenses)? gpl 2 0"],
    "gpl-3": ["gnu org licenses gpl 3 0"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided"],
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software", "opensource org licenses? mit"],
    "mpl-2": ["mozilla org mpl 2 0", "this source code form is subject to the terms of the mozilla public license"],
    "public-domain": ["released into the public domain", "dedicated to the public domain", "this( [^ ]+){1,3} is in the public domain"],
    "unlicense": ["this is free and unencumbered software released into the public domain", "unlicense org"],
    "zlib": ["this software is provided as is without any express or implied warranty in no event will the authors be held liable"],
}
#: Forms of a statement around a license's name, with their priority (0 is highest) and how sure they are.
FORMS = {
    "spdx license identifier {}": (1, 1.0),
    "under( the)?( terms of)?( the)?( conditions of)?( the)?( an?)? {}( license)?": (1, 0.95),
    "{}": (3, 0.6),
}
TEXT_FORM = (2, 0.9)


def rules() -> list[dict]:
    """All rules in order; of equal detections with equal priority the earlier rule's counts.

    Each has the word it begins with, a keyword that stands in all its matches,
    its pattern over words, label, priority and confidence.
    """
    found = [(phrase, phrase, label, 0, 1.0) for phrase, label in PHRASES.items()]
    for form, (priority, confidence) in FORMS.items():
        found += [(form.format(name), name, label, priority, confidence) for label, names in NAMES.items() for name in names]
    found += [(text, text, label, *TEXT_FORM) for label, texts in TEXTS.items() for text in texts]
    return [
        {
            "first": re.match("[a-z0-9]+", pattern)[0],
            "keyword": f" {re.match('[a-z0-9]+', name)[0]}",
            "pattern": "^ " + pattern.replace(" ~", "( version)? v?") + "(?= )",
            "label": label, "priority": priority, "confidence": confidence, "rule": i,
        }
        for i, (pattern, name, label, priority, confidence) in enumerate(found)
    ]


def words(text: Column) -> Column:
    """The words of a text, A to Z in lower case: runs of ASCII letters and digits and characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def detections(held: Column) -> Column:
    """Every match of a rule in an array of words, by begin, longest first: ``begin, minus_end, priority, rule, label, confidence``."""
    by_first = defaultdict(list)
    for rule in rules():
        by_first[rule.pop("first")].append(rule)
    fields = "keyword string, pattern string, label string, priority int, confidence double, rule int"
    table = F.from_json(F.lit(json.dumps(by_first)), f"map<string, array<struct<{fields}>>>")
    places = F.filter(F.transform(held, lambda w, i: F.when(w.isin(*by_first), i)), lambda i: i.isNotNull())
    near = F.transform(places, lambda i: F.struct(i.alias("begin"), F.get(held, i).alias("first"), F.concat(F.lit(" "), F.array_join(F.slice(held, i + 1, F.lit(REACH)), " "), F.lit(" ")).alias("text")))

    def tried(place: Column) -> Column:
        likely = F.filter(F.element_at(table, place["first"]), lambda r: F.contains(place["text"], r["keyword"]))
        matches = F.transform(likely, lambda r: F.struct(r.alias("rule"), F.regexp_substr(place["text"], r["pattern"]).alias("match")))
        return F.transform(
            F.filter(matches, lambda m: m["match"].isNotNull()),
            lambda m: F.struct(
                place["begin"].alias("begin"),
                (1 - place["begin"] - F.size(F.split(m["match"], " "))).alias("minus_end"),
                m["rule"]["priority"].alias("priority"), m["rule"]["rule"].alias("rule"), m["rule"]["label"].alias("label"), m["rule"]["confidence"].alias("confidence"),
            ),
        )

    return F.array_sort(F.flatten(F.transform(near, tried)))


def not_contained(found: Column) -> Column:
    """Of sorted detections, those that lie in no other of the same or a higher priority.

    Whatever holds a detection comes before it, so it's enough to know how far
    the detections of each priority have reached.
    """
    kind = "array<struct<begin: int, minus_end: int, priority: int, rule: int, label: string, confidence: double>>"

    def step(state: Column, d: Column) -> Column:
        end = -d["minus_end"]
        reached = F.transform(state["reached"], lambda r, priority: F.when(priority >= d["priority"], F.greatest(r, end)).otherwise(r))
        kept = F.when(F.get(state["reached"], d["priority"]) < end, F.concat(state["kept"], F.array(d))).otherwise(state["kept"])
        return F.struct(reached.alias("reached"), kept.alias("kept"))

    def chunk(state: Column, i: Column) -> Column:
        start = F.struct(state["reached"].alias("reached"), F.array().cast(kind).alias("kept"))
        done = F.aggregate(F.slice(found, i * CHUNK + 1, F.lit(CHUNK)), start, step)
        # A list of one, so that the chunk is worked through once.
        return F.get(F.transform(F.array(done), lambda d: F.struct(d["reached"].alias("reached"), F.concat(state["kept"], F.array(d["kept"])).alias("kept"))), F.lit(0))

    start = F.struct(F.array_repeat(F.lit(0), 4).alias("reached"), F.array().cast(f"array<{kind}>").alias("kept"))
    return F.flatten(F.aggregate(F.sequence(F.lit(0), F.floor(F.size(found) / CHUNK).cast("int")), start, chunk)["kept"])


def license_statements(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id, n_words`` and ``statements``, the license statements of its whole text in order.

    A statement has its ``label``, ``begin`` and ``end`` (words from 0, the end
    not included), ``is_phrase`` (one of ``PHRASES``) and ``confidence``. Null
    and empty texts have no words and no statements. Repeated rows and rows
    without an id are treated one by one.
    """
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words(F.col("text").cast("string")).alias("words"))
    found = found.select("doc_id", F.size("words").cast("long").alias("n_words"), detections(F.col("words")).alias("found"))
    statement = lambda d: F.struct(d["label"].alias("label"), d["begin"].alias("begin"), (-d["minus_end"]).alias("end"), (d["priority"] == 0).alias("is_phrase"), d["confidence"].alias("confidence"))
    kept = F.when(F.size("found") > 0, not_contained(F.col("found"))).otherwise(F.col("found"))
    return found.select("doc_id", "n_words", F.transform(kept, statement).alias("statements"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document states, how sure that is, and where the common phrases stand."""
    found = license_statements(read_table(spark, data_dir, "documents"))
    phrases = F.filter("statements", lambda s: s["is_phrase"])
    labels = lambda statements: F.array_join(F.array_sort(F.array_distinct(F.transform(statements, lambda s: s["label"]))), ",")
    return found.withColumn("phrases", phrases).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.col("phrases.begin")).cast("long").alias("first_word"),
        F.array_max(F.col("phrases.begin")).cast("long").alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("statements").alias("labels"),
        F.coalesce(F.array_max(F.col("statements.confidence")), F.lit(0.0)).alias("score"),
    )
