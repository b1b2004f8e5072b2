"""Licence notices that are wrapped over several lines."""

from __future__ import annotations

from shiftlens.llm import license_scan

NOTICES = {
    "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
    "isc": "# Permission to use, copy, modify, and/or distribute this software for any\n# purpose with or without fee is hereby granted",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not",
}


def test_wrapped_notices_get_their_labels(spark):
    before = "some words of a file\n" * 9
    texts = [before[k:] + notice + "\nmore" for notice in NOTICES.values() for k in range(0, 100, 7)]
    want = [label for label in NOTICES for _ in range(0, 100, 7)]
    far = "released last year\n" + "other words\n" * 5 + "under the sea\na license"  # too far apart for a notice
    docs = spark.createDataFrame(list(enumerate([*texts, far])), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(docs).collect()}
    assert got == dict(enumerate([*want, ""]))
