"""Wording of the common public licenses: their usual notices, and the full texts in ``licenses``."""

from __future__ import annotations

from itertools import product
from pathlib import Path

GNU = [("GPL", "General", "1 2 3"), ("LGPL", "Lesser General", "2.1 3"), ("LGPL", "Library General", "2"), ("AGPL", "Affero General", "3")]
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
NAMED = [
    ("MIT", "MIT License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("ISC", "ISC License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("EPL-1.0", "Eclipse Public License, Version 1.0"),
    ("EPL-2.0", "Eclipse Public License, Version 2.0"),
    ("Unlicense", "Unlicense"),
    ("CC0-1.0", "CC0 1.0"),
]
#: What sets the Affero license's terms apart from those of the GPL, version 3.
REMOTE_USE = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently
offer all users interacting with it remotely through a computer network (if your version supports such interaction) an
opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a
network server at no charge, through some standard or customary means of facilitating copying of software. This
Corresponding Source shall include the Corresponding Source for any work covered by version 3 of the GNU General Public
License that is incorporated pursuant to the following paragraph.
Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a work
licensed under version 3 of the GNU General Public License into a single combined work, and to convey the resulting work.
The terms of this License will continue to apply to the part which is the covered work, but the work with which it is
combined will remain governed by version 3 of the GNU General Public License.
"""


def gnu_notices() -> list[tuple[str, str]]:
    found = []
    for short, kind, versions in GNU:
        name = f"GNU {kind} Public License"
        free = f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation"
        found.append((short, f"This program {free}"))
        for version in versions.split():
            license = f"{short}-{version if '.' in version else version + '.0'}"
            found += [
                (license, f"This work is licensed under the {name}, version {version}."),
                (license, f"Licensed under the {name} v{version}"),
                (license, f"This program {free}, either version {version} of the License, or (at your option) any later version."),
                (license, f"This program {free}, version {version}."),
            ]
    return found


def creative_commons_notices() -> list[tuple[str, str]]:
    found = []
    for (short, name), version in product(CREATIVE_COMMONS.items(), ["1.0", "2.0", "2.5", "3.0", "4.0"]):
        kind = "International" if version == "4.0" else "Unported" if version == "3.0" else "Generic"
        found += [
            (f"CC-{short}-{version}", f"Licensed under CC {short} {version}."),
            (f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {name} {version} {kind} License."),
            (f"CC-{short}-{version}", f"Creative Commons {name} {version} {kind} Public License"),
        ]
    return found


def full_texts() -> list[tuple[str, str]]:
    texts = {p.stem: p.read_text(encoding="utf-8") for p in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}
    terms = texts["GPL-3.0"].split("TERMS AND CONDITIONS")[1].replace("GNU General", "GNU Affero General")
    before, after = terms.split("  13. Use with")[0], terms.split("  14. Revised")[1]
    return [*texts.items(), ("AGPL-3.0", f"{before}{REMOTE_USE}  14. Revised{after}")]


def templates() -> list[tuple[str, str]]:
    """License identifier and wording."""
    named = [(short, f"{verb} under the {name}") for short, name in NAMED for verb in ("Licensed", "Released")]
    return [
        *named,
        ("CC0-1.0", "Licensed under CC0 1.0."),
        ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        *gnu_notices(),
        *creative_commons_notices(),
        *full_texts(),
    ]
