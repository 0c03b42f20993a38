"""Standard notices and short texts of common licenses, as (label, template) pairs."""


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;match="{"|".join(alternatives)}">>'


def _wildcard(name: str, min_length: int, max_length: int) -> str:
    return f'<<var;name="{name}";match=".{{{min_length},{max_length}}}">>'


def _version(major: int, minor: int = 0) -> str:
    major_pattern = _one_of(f"version {major}", f"v {major}", f"v{major}", str(major))
    return f"{major_pattern} {minor or _optional('0')}"


_LICENSE = _one_of("license", "licence")
_UNDER = (
    f"{_one_of('licensed', 'licenced', 'released', 'distributed', 'available')} under"
)
_GRANT = f"{_UNDER} {_optional('the terms of')} {_one_of('the', 'a', 'an', '')}"
_COPYRIGHT = _optional(f"Copyright {_wildcard('years and holder', 1, 20)}")
# Typographic quotes are tokenized as part of the word, so both variants are listed.
_AS_IS = _one_of("as is", "“as is”")

_MIT = f"""{_optional("MIT License")} {_COPYRIGHT}
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the {_one_of("Software", "“Software”")}), to deal in the Software
without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice {_optional("(including the next paragraph)")} shall be included in all copies
or substantial portions of the Software."""

_ISC = f"""{_COPYRIGHT} Permission to use, copy, modify, {_one_of("and", "and/or")} distribute this
software for any purpose with or without fee is hereby granted, provided that the above copyright
notice and this permission notice appear in all copies."""

_BULLET = _wildcard("bullet", 0, 1)
_BSD_CLAUSES = f"""Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: {_BULLET} Redistributions of source
code must retain the above copyright notice, this list of conditions and the following disclaimer.
{_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_ENDORSEMENT = f"""{_BULLET} Neither the {_one_of("name", "names")} of {_wildcard("holder", 1, 15)}
nor the names of {_wildcard("contributors", 1, 5)} may be used to endorse or promote products derived
from this software without specific prior written permission."""
_BSD_DISCLAIMER = f"THIS SOFTWARE IS PROVIDED {_wildcard('provider', 0, 15)} {_AS_IS}"

_APACHE = f"""{_COPYRIGHT} Licensed under the Apache License, Version 2.0 (the
{_one_of("License", "“License”")}); you may not use {_wildcard("this file", 1, 4)} except in compliance
with the License."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# Maps each GNU license label to its (variant, major version, minor version).
_GNU = {
    "gpl-2": ("", 2, 0),
    "gpl-3": ("", 3, 0),
    "lgpl-2.1": ("Lesser", 2, 1),
    "lgpl-3": ("Lesser", 3, 0),
    "agpl-3": ("Affero", 3, 0),
}
_PUBLISHER = _optional(
    f"as published by the Free Software Foundation {_optional('either')}"
)

# Creative Commons license conditions and their valid combinations.
_CONDITIONS = {
    "by": "Attribution",
    "nc": _one_of("NonCommercial", "Non-Commercial"),
    "nd": _one_of("NoDerivatives", "NoDerivs", "No Derivatives"),
    "sa": _one_of("ShareAlike", "Share Alike"),
}
_COMBINATIONS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_VERSION = _one_of("1.0", "2.0", "2.5", "3.0", "4.0", "license", "licence")

# Maps each label to its SPDX short identifier.
_SPDX_IDENTIFIERS = {
    "mit": "MIT",
    "isc": "ISC",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "apache-2": "Apache-2.0",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
    "cc0": "CC0-1.0",
}

COMMON_LICENSES = (
    ("mit", _MIT),
    ("mit", f"{_GRANT} MIT {_LICENSE}"),
    ("isc", _ISC),
    ("bsd-2-clause", f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}"),
    ("bsd-3-clause", f"{_BSD_CLAUSES} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    ("apache-2", _APACHE),
    ("apache-2", f"{_GRANT} Apache {_optional(_LICENSE)} {_version(2)}"),
    ("mpl-2", _MPL),
    ("unlicense", _UNLICENSE),
    *(
        (
            label,
            f"GNU {variant} General Public {_LICENSE} {_PUBLISHER} {_version(*version)}",
        )
        for label, (variant, *version) in _GNU.items()
    ),
    *(
        (f"cc-{combination}", f"{name} {_CC_VERSION}")
        for combination in _COMBINATIONS
        for name in (
            f"CC {combination}",
            f"Creative Commons {' '.join(map(_CONDITIONS.get, combination.split('-')))}",
        )
    ),
    ("cc0", f"CC0 1.0 {_optional('Universal')}"),
    ("all-rights-reserved", f"{_COPYRIGHT} All rights reserved."),
    *(
        (label, f"SPDX-License-Identifier: {spdx_id}")
        for label, spdx_id in _SPDX_IDENTIFIERS.items()
    ),
)
