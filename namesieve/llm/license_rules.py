"""Sentence patterns for licence notices, and the rules that map them to licences."""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A rule that identifies a licence by an ordered sequence of consecutive sentences.

    `sentences` is a space-separated list of sentence IDs. `a|b` matches either ID, and a trailing
    `?` makes a sentence optional.
    """

    license: str
    terms: str
    sentences: str


# Licence categories, from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "share-alike",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

# Prefilter: every known sentence contains one of these stems, so sentences with none are skipped.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "redistribut",
    "permission",
    "warrant",
    "domain",
    "gpl",
    "commons",
    "acknowledg",
    "under",
)

# Equivalent spellings and the canonical form used by the sentence patterns.
NORMALIZATION_RULES = (
    (r"licenc", "licens"),
    (r"\b(?:version|ver|v) ?(?=[0-9])", ""),
    (r"(?:gnu )?affero general public license|gnu agpl", "agpl"),
    (r"(?:gnu )?(?:lesser|library) general public license|gnu lgpl", "lgpl"),
    (r"(?:gnu )?general public license|gnu gpl", "gpl"),
    (r"gplv?(?=[0-9])", "gpl "),
    (r"mozilla public license", "mpl"),
    (r"creative commons attribution", "cc by"),
    (r"creative commons (?:zero|cc0)", "cc0"),
    (r"non ?commercial", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv(?:ative work|ative)?s", "nd"),
)

_GRANT_PATTERN = (
    r"(?:\b(?:licensed|released|distributed|available|published|provided|modify it) under"
    r"|\b(?:governed by|subject to)|spdx license identifier|^license)\b.{0,80}?\b"
)
_DUAL_LICENSE_PATTERN = r".{0,30}?\bor\b.{0,30}?\b"
_OR_LATER_PATTERN = r".{0,80}?\b(?:any later version|or later)\b"

# Regex for each sentence ID, applied to normalised sentences. The first match determines the ID.
SENTENCE_PATTERNS = {
    "denial": r"\b(?:not|never|no longer) (?:licensed|released|distributed|available) under\b",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"above copyright notice and this permission notice .{0,40}?shall be included",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute .{0,50}?or without fee",
    "bsd_grant": r"redistribution and use in source and binary forms .{0,40}?are permitted",
    "bsd_source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd_advertising": r"all advertising materials mentioning .{0,80}?acknowledge?ment",
    "bsd_endorsement": r"used to endorse or promote products derived .{0,80}?permission",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose",
    "unlicense_grant": r"free and unencumbered software released into the public domain",
    "mit_or_apache": _GRANT_PATTERN
    + rf"(?:mit\b{_DUAL_LICENSE_PATTERN}apache|apache{_DUAL_LICENSE_PATTERN}mit\b)",
    "apache_2": _GRANT_PATTERN + r"apache (?:software )?(?:license )?2\b",
    "mit_named": _GRANT_PATTERN + r"mit\b",
    "isc_named": _GRANT_PATTERN + r"isc\b",
    "bsd_3_named": _GRANT_PATTERN
    + r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "bsd_2_named": _GRANT_PATTERN + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "mpl_2": _GRANT_PATTERN + r"mpl 2\b",
    "agpl_3": _GRANT_PATTERN + r"agpl\b.{0,80}?\b3\b",
    "lgpl_2_1": _GRANT_PATTERN + r"lgpl\b[^0-9]{1,80}2\.1\b",
    "lgpl_3": _GRANT_PATTERN + r"lgpl\b[^0-9]{1,80}3\b",
    "gpl_2_or_later": _GRANT_PATTERN + r"gpl\b[^0-9]{1,80}2\b" + _OR_LATER_PATTERN,
    "gpl_3_or_later": _GRANT_PATTERN + r"gpl\b[^0-9]{1,80}3\b" + _OR_LATER_PATTERN,
    "gpl_2": _GRANT_PATTERN + r"gpl\b[^0-9]{1,80}2\b",
    "gpl_3": _GRANT_PATTERN + r"gpl\b[^0-9]{1,80}3\b",
    "gpl_any": _GRANT_PATTERN + r"gpl\b",
    "cc_by_nc_nd": _GRANT_PATTERN + r"cc by nc nd\b",
    "cc_by_nc_sa": _GRANT_PATTERN + r"cc by nc sa\b",
    "cc_by_nc": _GRANT_PATTERN + r"cc by nc\b",
    "cc_by_nd": _GRANT_PATTERN + r"cc by nd\b",
    "cc_by_sa": _GRANT_PATTERN + r"cc by sa\b",
    "cc_by": _GRANT_PATTERN + r"cc by\b",
    "cc_zero": _GRANT_PATTERN + r"cc0\b",
    "dedication": r"\b(?:dedicated to|released into|placed in|work is in) the public domain",
    "no_warranty": r"\bas is\b.{0,80}?warrant|without any warranty",
    "rights_reserved": r"\ball rights reserved\b",
    "copyright": r"(?:\bcopyright|©) (?:c |© )?[0-9]{4}\b",
}

_COPYRIGHT_PREFIX = "rights_reserved? copyright? "

# Rules are applied in order, and each consumes the sentences it matches. Longer notices must
# therefore precede their prefixes, and a standalone "all rights reserved" comes last.
RULES = (
    *(
        LicenseRule(name, terms, _COPYRIGHT_PREFIX + sentences)
        for name, terms, sentences in (
            (
                "BSD-4-Clause",
                "permissive",
                "bsd_grant bsd_source bsd_binary bsd_advertising",
            ),
            (
                "BSD-3-Clause",
                "permissive",
                "bsd_grant bsd_source bsd_binary bsd_endorsement",
            ),
            ("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
            ("BSD-3-Clause", "permissive", "bsd_3_named"),
            ("BSD-2-Clause", "permissive", "bsd_2_named"),
            ("MIT OR Apache-2.0", "permissive", "mit_or_apache"),
            ("MIT", "permissive", "mit_grant mit_notice"),
            ("MIT-0", "permissive", "mit_grant no_warranty"),
            ("MIT", "permissive", "mit_named"),
            ("ISC", "permissive", "isc_grant|isc_named"),
            ("Zlib", "permissive", "no_warranty? zlib_grant"),
            ("Apache-2.0", "permissive", "apache_2"),
            ("MPL-2.0", "copyleft", "mpl_2"),
            ("AGPL-3.0", "copyleft", "agpl_3"),
            ("LGPL-2.1", "copyleft", "lgpl_2_1"),
            ("LGPL-3.0", "copyleft", "lgpl_3"),
            ("GPL-2.0-or-later", "copyleft", "gpl_2_or_later"),
            ("GPL-3.0-or-later", "copyleft", "gpl_3_or_later"),
            ("GPL-2.0", "copyleft", "gpl_2"),
            ("GPL-3.0", "copyleft", "gpl_3"),
            ("GPL", "copyleft", "gpl_any"),
            ("CC-BY-NC-ND", "non-commercial", "cc_by_nc_nd"),
            ("CC-BY-NC-SA", "non-commercial", "cc_by_nc_sa"),
            ("CC-BY-NC", "non-commercial", "cc_by_nc"),
            ("CC-BY-ND", "no-derivatives", "cc_by_nd"),
            ("CC-BY-SA", "share-alike", "cc_by_sa"),
            ("CC-BY", "permissive", "cc_by"),
            ("CC0-1.0", "public-domain", "cc_zero"),
            ("Unlicense", "public-domain", "unlicense_grant"),
            ("Public-Domain", "public-domain", "dedication"),
        )
    ),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
)
