"""Sentence patterns for licence detection, and the rules that map sentence sequences to licences."""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence, its category, and the ordered, space-separated sentence ids that identify it."""

    license: str
    category: str
    sentences: str


UNKNOWN = "unknown"

# In ascending order of strictness. Any licence in the same text takes precedence over a bare "all rights reserved".
CATEGORIES = ("reserved", "public_domain", "permissive", "copyleft", "restricted")

# A sentence containing any of these (case-insensitive) is treated as legal text even if it matches no known pattern.
LEGAL_KEYWORDS = (
    "licen[cs]",
    "copyright",
    r"rights\W+reserved",
    "redistribut",
    "permission",
    "warrant",
    "liable",
    r"public\W+domain",
    r"advertising\W+materials",
    r"your\W+option\W+any\W+later\W+version",
)

_LICENSED_UNDER = (
    "(?:(?<!not )(?<!never )(?<!longer )(?:licensed|released|distributed|published|provided|available) under"
    "|spdx license identifier|license)(?: the terms of)?(?: the| an?)?"
)
_GNU_PREFIX = "(?:" + _LICENSED_UNDER + "|modify it under the terms of the)"
_BY_FSF = "(?: as published by the free software foundation)?(?: either)?"
_GPL = f"{_GNU_PREFIX} (?:gnu )?(?:general public license|gpl){_BY_FSF}"
_LGPL = f"{_GNU_PREFIX} (?:gnu )?(?:(?:lesser|library) general public license|lgpl){_BY_FSF}"
_AGPL = f"{_GNU_PREFIX} (?:gnu )?(?:affero general public license|agpl){_BY_FSF}"
_CC_BY = f"{_LICENSED_UNDER} (?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"

# Regexes for normalised sentences: lower-case words and numbers, without punctuation or "version" before a number.
SENTENCE_PATTERNS = {
    "copyright": r"copyright(?: c)? \d{4}",
    "rights_reserved": "all rights reserved",
    "public_domain": "(?<!not )(?:released|dedicated|placed) (?:in|into|to) the public domain",
    "unlicense_grant": "this is free and unencumbered software",
    "mit_named": f"{_LICENSED_UNDER} mit|(?<=^ )(?:the )?mit license(?: mit)?(?= $| copyright)",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies",
    "mit_as_is": "the software is provided as is without warranty of any kind",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any purpose",
    "isc_notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "isc_as_is": "the software is provided as is and the authors? disclaims? all warranties",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software without specific prior",
    "bsd_as_is": "this software is provided by .{1,120} as is and any express(?:ed)? or implied warranties",
    "bsd_2_named": f"{_LICENSED_UNDER} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd_3_named": f"{_LICENSED_UNDER} (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "no_liability": "in no event shall .{1,120} be liable",
    "apache_2_named": f"(?:{_LICENSED_UNDER}|licenses this file to you under the) apache(?: software)?(?: license)? 2",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "software distributed under the license is distributed on an as is basis",
    "apache_see": "see the license for the specific language governing permissions",
    "mpl_2_named": f"(?:{_LICENSED_UNDER}|subject to the terms of the) (?:mozilla public license|mpl) 2",
    "epl_2_named": f"{_LICENSED_UNDER} (?:eclipse public license|epl) 2",
    "gpl_named": rf"(?>{_GPL})(?! \d)",
    "gpl_2_named": f"{_GPL} 2",
    "gpl_3_named": f"{_GPL} 3",
    "lgpl_2_1_named": f"{_LGPL} 2 1",
    "lgpl_3_named": f"{_LGPL} 3",
    "agpl_3_named": f"{_AGPL} 3",
    "or_later": r"or at your option any later version|(?<=\d )or(?: any)? later",
    "gnu_as_is": "is distributed in the hope that it will be useful but without any warranty",
    "gnu_see": "see the gnu .{0,20}general public license for more details",
    "gnu_copy": "you should have received a copy of the gnu",
    "cc0_named": f"{_LICENSED_UNDER} (?:cc0|creative commons (?:cc0|zero))",
    "cc_by_3_named": f"{_CC_BY} 3",
    "cc_by_4_named": f"{_CC_BY} 4",
    "cc_by_sa_3_named": f"{_CC_BY} {_SA} 3",
    "cc_by_sa_4_named": f"{_CC_BY} {_SA} 4",
    "cc_by_nd_4_named": f"{_CC_BY} {_ND} 4",
    "cc_by_nc_3_named": f"{_CC_BY} {_NC} 3",
    "cc_by_nc_4_named": f"{_CC_BY} {_NC} 4",
    "cc_by_nc_sa_4_named": f"{_CC_BY} {_NC} {_SA} 4",
    "cc_by_nc_nd_4_named": f"{_CC_BY} {_NC} {_ND} 4",
}

# Phrases that also occur in ordinary prose ("Python 3 or later"). They only match in a sentence that contains a
# legal keyword or matches another pattern.
QUALIFIERS = ("or_later",)

# Sentences that accompany licences but do not distinguish between them. They are filtered out before rule matching.
INCIDENTAL_SENTENCES = "copyright no_liability apache_copy apache_as_is apache_see gnu_as_is gnu_see gnu_copy".split()

# Order matters: longer sequences must precede their subsequences.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement bsd_as_is",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_endorsement bsd_as_is",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_as_is"
    ),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice mit_as_is"),
    LicenseRule("MIT-0", "permissive", "mit_grant mit_as_is"),
    LicenseRule("ISC", "permissive", "isc_grant isc_notice isc_as_is"),
    LicenseRule("0BSD", "permissive", "isc_grant isc_as_is"),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant public_domain"),
    LicenseRule("GPL-2.0-or-later", "copyleft", "gpl_2_named or_later"),
    LicenseRule("GPL-3.0-or-later", "copyleft", "gpl_3_named or_later"),
    LicenseRule("LGPL-2.1-or-later", "copyleft", "lgpl_2_1_named or_later"),
    LicenseRule("LGPL-3.0-or-later", "copyleft", "lgpl_3_named or_later"),
    LicenseRule("AGPL-3.0-or-later", "copyleft", "agpl_3_named or_later"),
    LicenseRule("GPL-2.0-only", "copyleft", "gpl_2_named"),
    LicenseRule("GPL-3.0-only", "copyleft", "gpl_3_named"),
    LicenseRule("LGPL-2.1-only", "copyleft", "lgpl_2_1_named"),
    LicenseRule("LGPL-3.0-only", "copyleft", "lgpl_3_named"),
    LicenseRule("AGPL-3.0-only", "copyleft", "agpl_3_named"),
    LicenseRule("GPL-1.0-or-later", "copyleft", "gpl_named"),
    LicenseRule("MPL-2.0", "copyleft", "mpl_2_named"),
    LicenseRule("EPL-2.0", "copyleft", "epl_2_named"),
    LicenseRule("Apache-2.0", "permissive", "apache_2_named"),
    LicenseRule("MIT", "permissive", "mit_named"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_2_named"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd_3_named"),
    LicenseRule("CC-BY-3.0", "permissive", "cc_by_3_named"),
    LicenseRule("CC-BY-4.0", "permissive", "cc_by_4_named"),
    LicenseRule("CC-BY-SA-3.0", "copyleft", "cc_by_sa_3_named"),
    LicenseRule("CC-BY-SA-4.0", "copyleft", "cc_by_sa_4_named"),
    LicenseRule("CC-BY-ND-4.0", "restricted", "cc_by_nd_4_named"),
    LicenseRule("CC-BY-NC-3.0", "restricted", "cc_by_nc_3_named"),
    LicenseRule("CC-BY-NC-4.0", "restricted", "cc_by_nc_4_named"),
    LicenseRule("CC-BY-NC-SA-4.0", "restricted", "cc_by_nc_sa_4_named"),
    LicenseRule("CC-BY-NC-ND-4.0", "restricted", "cc_by_nc_nd_4_named"),
    LicenseRule("CC0-1.0", "public_domain", "cc0_named"),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "public_domain"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "reserved", "rights_reserved"),
)
