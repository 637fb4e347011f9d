"""Text templates for license detection."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class LicenseTemplate(NamedTuple):
    """A passage that identifies a license. Its key phrases, in square brackets, must match word for word.

    A ``base`` template identifies a license family; all others identify a specific license.
    """

    label: str
    wording: str
    base: bool = False

    def words(self) -> list[tuple[str, bool, int]]:
        """Tokenize the template the same way as documents, returning ``(word, mandatory, part)`` tuples.

        Words in a key phrase are mandatory. A part, indexed from 0, is a key phrase plus the words before it;
        the last part also includes any trailing words.
        """
        segments = [
            re.findall(WORD_PATTERN, text)
            for text in re.split(r"[\[\]]", self.wording.translate(_ASCII_LOWER))
        ]
        key_phrases = segments[1::2]
        if not key_phrases or not all(key_phrases):
            raise ValueError(
                f"the template for {self.label} has no key phrase, or an empty one"
            )
        return [
            (word, index % 2 == 1, min(index // 2, len(key_phrases) - 1))
            for index, segment in enumerate(segments)
            for word in segment
        ]


# SPDX identifiers of common licenses. Each also matches its "-only" and "-or-later" variants.
SPDX_IDS = """
    0BSD AGPL-3.0 Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0 BUSL-1.1 CDDL-1.0
    EPL-1.0 EPL-2.0 EUPL-1.2 GFDL-1.3 GPL-2.0 GPL-3.0 ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 MIT MPL-1.1 MPL-2.0 ODbL-1.0
    OFL-1.1 SSPL-1.0 Unlicense Zlib
""".split()

# Creative Commons conditions beyond attribution: abbreviation -> full name.
CC_CONDITIONS = {
    "nc": "NonCommercial",
    "nc-nd": "NonCommercial-NoDerivatives",
    "nc-sa": "NonCommercial-ShareAlike",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
}

# GNU licenses: label -> (name, versions).
GNU_LICENSES = {
    "agpl": ("Affero General Public License", ["3"]),
    "gfdl": ("Free Documentation License", ["1.2", "1.3"]),
    "gpl": ("GNU General Public License", ["2", "3"]),
    "lgpl": ("Lesser General Public License", ["2.1", "3"]),
}

# Generic phrases that identify a license family.
_FAMILY_TEMPLATES = (
    LicenseTemplate("cc-by", "[CC BY]", base=True),
    LicenseTemplate("gpl", "[General Public License]", base=True),
    LicenseTemplate("reserved", "[All rights reserved]", base=True),
)

# Standard notices and opening words of common public licenses.
_NOTICE_TEMPLATES = (
    LicenseTemplate(
        "agpl", "under the terms of the [GNU Affero General Public License]"
    ),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    LicenseTemplate("apache-2.0", "under the [Apache 2.0 License]"),
    LicenseTemplate("artistic-2.0", "under the terms of the [Artistic License] [2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, are permitted",
    ),
    LicenseTemplate("bsd", "under the [BSD License]"),
    LicenseTemplate("bsd-2-clause", "[BSD 2-Clause] License"),
    LicenseTemplate("bsd-3-clause", "[BSD 3-Clause] License"),
    LicenseTemplate(
        "bsl-1.0", "Distributed under the [Boost Software License], Version 1.0"
    ),
    LicenseTemplate("cc-by", "under a [Creative Commons Attribution]"),
    LicenseTemplate("cc0", "[CC0 1.0] Universal"),
    LicenseTemplate("epl-1.0", "under the terms of the [Eclipse Public License] [1.0]"),
    LicenseTemplate("epl-2.0", "under the terms of the [Eclipse Public License] [2.0]"),
    LicenseTemplate(
        "isc",
        "distribute this software for [any purpose with or without fee] is hereby granted",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the [GNU Lesser General Public License]"
    ),
    LicenseTemplate("mit", "under the [MIT License]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person [obtaining a copy]",
    ),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseTemplate("odbl-1.0", "made available under the [Open Database License]"),
    LicenseTemplate(
        "ofl-1.1", "licensed under the [SIL Open Font License], Version [1.1]"
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the public domain",
    ),
)


def _generate_license_templates() -> Iterator[LicenseTemplate]:
    yield from _NOTICE_TEMPLATES
    for abbreviation, full_name in CC_CONDITIONS.items():
        yield LicenseTemplate(f"cc-by-{abbreviation}", f"[CC BY-{abbreviation}]")
        yield LicenseTemplate(
            f"cc-by-{abbreviation}", f"[Creative Commons Attribution-{full_name}]"
        )
    for family, (name, versions) in GNU_LICENSES.items():
        for version in versions:
            wording = f"[{name}] as published by the Free Software Foundation, either [version {version}]"
            yield LicenseTemplate(f"{family}-{float(version)}", wording)


def _spelling_variants(template: LicenseTemplate) -> list[LicenseTemplate]:
    return sorted(
        {
            template,
            template._replace(wording=template.wording.replace("License]", "Licence]")),
        }
    )


TEMPLATES = (
    *_FAMILY_TEMPLATES,
    *(
        variant
        for template in _generate_license_templates()
        for variant in _spelling_variants(template)
    ),
    *(
        LicenseTemplate(spdx_id.lower(), f"[SPDX-License-Identifier: {spdx_id}]")
        for spdx_id in SPDX_IDS
    ),
)
