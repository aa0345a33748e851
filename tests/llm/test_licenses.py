from shadowsync.llm.licenses import HEADERS, license_texts, scan_licenses

# A made-up source tree.
FILES = [
    ("a/LICENSE", "Some words.\nReleased under the MIT License.\nMore words."),
    ("a/b/c/code.py", "no notice"),
    ("a/b/own.py", "# Licensed under the Apache License, Version 2.0.\ncode"),
    ("a/d/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
    ("a/d/e/f.py", "we discuss the license question at length with everyone who asks about things"),
    ("ab/code.py", ""),
    ("top.py", None),
    (None, "Licensed under CC BY-NC 4.0."),
    ("a/LICENSE.old/x.py", "x"),
]


def test_headers_and_inheritance(spark):
    found = {r.path: (r.license, r.licensed_by) for r in scan_licenses(spark.createDataFrame([(*f, 1) for f in FILES], "path string, text string, license int")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/code.py": ("MIT", "a"), "a/b/own.py": ("Apache-2.0", "a/b/own.py"),
        "a/d/COPYING.txt": ("GPL-3.0", "a/d/COPYING.txt"), "a/d/e/f.py": ("GPL-3.0", "a/d"), "ab/code.py": (None, None),
        "top.py": (None, None), None: ("CC-BY-NC-4.0", None), "a/LICENSE.old/x.py": ("MIT", "a"),
    }


def test_repeated_rows_and_empty_table(spark):
    assert scan_licenses(spark.createDataFrame(FILES[:1] * 3, "path string, text string")).count() == 3
    assert scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def licenses_of(spark, files):
    return {r.path: r.license for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}


def test_whole_headers(spark):
    # Made-up files with the real headers.
    about = "Copyright (C) 2019 Jane Roe\n\nReads widgets from disk and shows them on small screens.\n\n"
    wrapped = {k: (about + "\n".join(" ".join(h.split()[i : i + 11]) for i in range(0, len(h.split()), 11))).split("\n") for k, h in HEADERS}
    hashes = [(f"{k}/a.py", "#!/usr/bin/env python\n" + "\n".join(f"# {x}" for x in lines) + "\n\nimport os\n") for k, lines in wrapped.items()]
    stars = [(f"{k}/a.c", "/*\n" + "\n".join(f" * {x}" for x in lines) + "\n */\nint main() {}\n") for k, lines in wrapped.items()]
    assert licenses_of(spark, hashes + stars) == {path: path.split("/")[0] for path, _ in hashes + stars}


def test_whole_license_files(spark):
    files = [(f"{k}/LICENSE", f"Copyright (c) 2020 Jane Roe\n\n{text}") for k, text in license_texts()]
    assert len(files) > 15 and licenses_of(spark, files) == {path: path.split("/")[0] for path, _ in files}


def test_titles_and_identifiers(spark):
    lines = {
        "BSD 3-Clause License": "BSD-3-Clause", "Mozilla Public License Version 2.0": "MPL-2.0", "GNU GENERAL PUBLIC LICENSE": "GPL-1.0-or-later",
        "// SPDX-License-Identifier: GPL-2.0": "GPL-2.0", "/* SPDX-License-Identifier: (Zlib OR MIT) AND ISC */": "(Zlib OR MIT) AND ISC",
        "Ask for a license to fish at the town hall.": None,
    }
    assert licenses_of(spark, [(line, line) for line in lines]) == lines


def test_long_comments(spark):
    assert licenses_of(spark, [("a.py", "# a word\n" * 100_000)]) == {"a.py": None}
