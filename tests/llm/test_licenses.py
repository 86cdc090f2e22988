import re

from tidewater.llm.licenses import license_scan

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def plain_scan(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_places_match_a_plain_scan(documents, odd_rows):
    rows = odd_rows + [
        (20, "Released under the MIT License. Apache License, Version 2.0; (CC BY-NC 4.0) under the the MIT license"),
        (21, "under the mit under the mit license license version 2"), (22, "cc by nc " * 500), (23, "mit " * 5000),
        (24, "UNDER\nTHE-MIT_LICENSE"), (25, "cc by"), (26, "nc by cc by nc"), (27, "ünder the mit license")]
    found = license_scan(documents(rows)).collect()
    assert sorted(((r.doc_id, *r[1:6]) for r in found), key=str) == sorted(((d, *plain_scan(t)) for d, t in rows), key=str)
    assert all(0 <= r.score <= 1 and (r.score > 0) == bool(r.labels) for r in found)


def test_longer_notices_add_labels(documents):
    rows = [(1, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
            (2, "This work is licensed under the GNU General Public License, version 3."),
            (3, "the general public has a license, version 3")]
    found = {r.doc_id: r for r in license_scan(documents(rows)).collect()}
    assert [found[i].labels for i in (1, 2, 3)] == ["mit", "gpl-3", ""]
    assert [found[i].base_labels for i in (1, 2, 3)] == ["", "", ""]
    assert 0.5 < found[1].score < 1 and found[2].score == 1 and found[3].score == 0


def test_empty_table(documents):
    assert license_scan(documents([])).count() == 0
