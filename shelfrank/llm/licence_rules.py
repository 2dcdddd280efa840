"""Patterns for known licence sentences, and the rules that map sentence sequences to licences.

Patterns match normalised sentences: text is lowercased, punctuation is collapsed to single spaces, "licence" becomes
"license", and versions are reduced to bare numbers, so "GPLv2", "v. 2.0" and "Version 2" all end in "2".
"""

from typing import NamedTuple

# A normalised sentence that matches no known pattern still counts as legal text if it contains one of these keywords.
LEGAL_WORDS = (
    "licens",
    "copyright",
    "rights",
    "permission",
    "warrant",
    "liable",
    "distribut",
    "public domain",
    "endorse",
    "released under",
    "available under",
    "published under",
    "creative commons",
    "cc by",
    "cc0",
)

# Prefilter keywords: every known or legal sentence contains one before normalisation, so other sentences are skipped.
# No keyword spans two words, so line breaks, comment markers and punctuation cannot prevent a match.
# Any sentence added to KNOWN_SENTENCES must also contain one.
CUES = (
    "licen",
    "copy",
    "©",
    "rights",
    "permission",
    "warrant",
    "liable",
    "distribut",
    "domain",
    "endorse",
    "provided",
    "basis",
    "under",
    "governed",
    "covered",
    "subject",
    "gpl",
    "commons",
    "cc",
)

# Phrases that grant a licence rather than just mention it. The licence name follows in the same sentence.
_GRANT = (
    r"(?<!not )\b(?:(?:licensed|released|distributed|available|published|provided|modify it|redistribute it"
    r"|licenses this file to you) under|governed by|covered by|subject to the terms of|spdx license identifier)"
    r"\b.{0,120}?\b"
)
_GPL = r"(?:(?<!lesser |library |affero )general public license|gpl)\b"
_LGPL = r"(?:(?:lesser|library) general public license|lgpl)\b"
_AGPL = r"(?:affero general public license|agpl)\b"
_CC_BY = r"(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)\b"
_ND = r" (?:nd|no ?deriv\w*)\b"
_SA = r" (?:sa|share ?alike)\b"
_VERSION = r"\D{0,80}?\b"

# Maps each sentence id to its regex. A sentence that matches several patterns gets their ids in this order.
KNOWN_SENTENCES = {
    "copyright": r"^copyright\b|\bcopyright (?:c )?\d{4}\b",
    "rights_reserved": r"\ball rights reserved\b",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"this permission notice .{0,40}?shall be included in all copies",
    "isc_permission": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "bsd_permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_endorsement": r"be used to endorse or promote products",
    "apache_compliance": r"you may not use this file except in compliance with the license",
    "license_copy": r"you (?:may obtain|should have received) a copy of the",
    "no_warranty": r"\bprovided .{0,60}?\bas is\b|\bon an as is basis\b|\bwithout any warranty\b",
    "no_liability": r"\bin no event shall .{0,80}?\bbe liable\b",
    "unlicense_release": r"free and unencumbered software released into the public domain",
    "public_domain": r"\b(?:released|placed|dedicated|is) (?:in|into|to) the public domain\b",
    "mit_grant": rf"{_GRANT}(?:mit|expat)\b",
    "isc_grant": rf"{_GRANT}isc\b",
    "bsd2_grant": rf"{_GRANT}(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    "bsd3_grant": rf"{_GRANT}(?:bsd 3 clause|3 clause bsd|new bsd)\b",
    "apache2_grant": rf"{_GRANT}apache (?:software )?(?:license )?2\b",
    "mpl2_grant": rf"{_GRANT}(?:mozilla public license|mpl) 2\b",
    "cc0_grant": rf"{_GRANT}(?:cc0|creative commons zero)\b",
    "cc_by_grant": rf"{_GRANT}{_CC_BY}\b",
    "cc_non_commercial": rf"{_CC_BY}{_NC}",
    "cc_no_derivatives": rf"{_CC_BY}(?:{_NC})?{_ND}",
    "cc_share_alike": rf"{_CC_BY}(?:{_NC})?{_SA}",
    "cc_version3": rf"{_CC_BY}{_VERSION}3\b",
    "cc_version4": rf"{_CC_BY}{_VERSION}4\b",
    "agpl3_grant": rf"{_GRANT}{_AGPL}{_VERSION}3\b",
    "lgpl21_grant": rf"{_GRANT}{_LGPL}{_VERSION}2 1\b",
    "lgpl3_grant": rf"{_GRANT}{_LGPL}{_VERSION}3\b",
    "gpl_grant": rf"{_GRANT}{_GPL}",
    "gpl_version2": rf"\b{_GPL}{_VERSION}2\b|\b2 of the gnu {_GPL}",
    "gpl_version3": rf"\b{_GPL}{_VERSION}3\b|\b3 of the gnu {_GPL}",
    # Require a licence mention to avoid false positives such as "needs Python 3 or later".
    "or_later": r"^(?=.*(?:license|gpl\b)).*\d (?:of the license )?or (?:at your option )?(?:any )?later\b",
}

# Licence categories, ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)


class LicenceRule(NamedTuple):
    """A rule that matches when the ids in ``sentences`` occur consecutively. A trailing ``?`` makes an id optional."""

    licence: str
    category: str
    sentences: str


_COPYRIGHT_NOTICE = "copyright? rights_reserved?"
_BSD = f"{_COPYRIGHT_NOTICE} bsd_permission bsd_source bsd_binary"
_GNU_GRANTS = {
    "AGPL-3.0": "agpl3_grant",
    "LGPL-2.1": "lgpl21_grant",
    "LGPL-3.0": "lgpl3_grant",
    "GPL-2.0": "gpl_grant gpl_version2",
    "GPL-3.0": "gpl_grant gpl_version3",
}
_CC_TERMS = (
    ("CC-BY-NC-ND", "non_commercial", "cc_non_commercial cc_no_derivatives"),
    ("CC-BY-NC-SA", "non_commercial", "cc_non_commercial cc_share_alike"),
    ("CC-BY-NC", "non_commercial", "cc_non_commercial"),
    ("CC-BY-ND", "no_derivatives", "cc_no_derivatives"),
    ("CC-BY-SA", "copyleft", "cc_share_alike"),
    ("CC-BY", "permissive", ""),
)
_CC_VERSIONS = {"-4.0": "cc_version4", "-3.0": "cc_version3", "": ""}

# Each rule consumes the sentences it matches, so longer sequences must be listed before their subsequences.
LICENCE_RULES = (
    LicenceRule("BSD-3-Clause", "permissive", f"{_BSD} bsd_endorsement"),
    LicenceRule("BSD-2-Clause", "permissive", _BSD),
    LicenceRule("MIT", "permissive", f"{_COPYRIGHT_NOTICE} mit_permission mit_notice"),
    LicenceRule(
        "MIT-0", "permissive", f"{_COPYRIGHT_NOTICE} mit_permission no_warranty"
    ),
    LicenceRule("ISC", "permissive", f"{_COPYRIGHT_NOTICE} isc_permission"),
    LicenceRule("Unlicense", "public_domain", "unlicense_release public_domain"),
    LicenceRule(
        "Apache-2.0",
        "permissive",
        f"{_COPYRIGHT_NOTICE} apache_compliance? apache2_grant",
    ),
    LicenceRule("MIT", "permissive", f"{_COPYRIGHT_NOTICE} mit_grant"),
    LicenceRule("ISC", "permissive", f"{_COPYRIGHT_NOTICE} isc_grant"),
    LicenceRule("BSD-3-Clause", "permissive", f"{_COPYRIGHT_NOTICE} bsd3_grant"),
    LicenceRule("BSD-2-Clause", "permissive", f"{_COPYRIGHT_NOTICE} bsd2_grant"),
    LicenceRule("MPL-2.0", "copyleft", f"{_COPYRIGHT_NOTICE} mpl2_grant"),
    *(
        LicenceRule(name + suffix, "copyleft", f"{_COPYRIGHT_NOTICE} {grant} {clause}")
        for name, grant in _GNU_GRANTS.items()
        for suffix, clause in (("-or-later", "or_later"), ("-only", ""))
    ),
    LicenceRule("GPL-1.0-or-later", "copyleft", f"{_COPYRIGHT_NOTICE} gpl_grant"),
    *(
        LicenceRule(
            name + suffix,
            category,
            f"{_COPYRIGHT_NOTICE} cc_by_grant {terms} {version}",
        )
        for name, category, terms in _CC_TERMS
        for suffix, version in _CC_VERSIONS.items()
    ),
    LicenceRule("CC0-1.0", "public_domain", "public_domain? cc0_grant"),
    LicenceRule("Public-Domain", "public_domain", "public_domain"),
    LicenceRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
)
