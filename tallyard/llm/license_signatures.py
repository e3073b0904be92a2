"""Signatures for detecting licences and other terms of use.

Each signature has a label, a keyword and a regular expression. Patterns match whole words in text
normalized to lowercase, single-spaced words, so "GPL-2.0+" becomes "gpl 2 0". The keyword is a
prefilter: every match contains it, so the pattern is evaluated only on texts that contain it too.
"""

from __future__ import annotations

from typing import NamedTuple

LICENSE = "licen[cs]e"
VERSION = "(?:version |ver |v ?)?"
PUBLIC = f"public {LICENSE}"
GNU_VERSION = f"(?:as published by the free software foundation )?(?:either )?{VERSION}"
OR_LATER = f"(?: of the {LICENSE})? or (?:at your option )?(?:any )?later"
ATTRIBUTION = "creative commons attribution"
NON_COMMERCIAL = "non ?commercial"
SHARE_ALIKE = "share ?alike"
NO_DERIVATIVES = "no ?deriv(?:s|atives|ative works)"
CC_LICENSE_URL = "creativecommons org licenses"
WORD_GAP = "(?: [^ ]+){0,12}?"

# Literal phrases that are always reported, regardless of overlapping matches.
BASE_PHRASES = (
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "mit", "mit license"),
)

# Sentences from the body or the standard notice of a licence.
LICENSE_TEXT_RULES = (
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "designed to ensure cooperation with the community in the case of network server",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "apache-2.0",
        "apache",
        "licensed to the apache software foundation (?:asf )?under one or more contributor",
    ),
    (
        "artistic",
        "artistic",
        "maintains some semblance of artistic control over the development of the package",
    ),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy (?:me|us) a beer in return",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        f"neither the names? of{WORD_GAP} may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "fsfap",
        "royalty",
        "permitted in any medium without royalty provided the copyright notice and this notice",
    ),
    (
        "fsful",
        "unlimited",
        "gives unlimited permission to copy (?:distribute and modify|and or distribute) it",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "gpl-2.0",
        "freedom",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "gpl-3.0",
        "copyleft",
        "gnu general public license is a free copyleft license for software and other kinds",
    ),
    (
        "hpnd",
        "hereby",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "ofl",
        "font",
        "permission is hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    ("sqlite-blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

# URLs of licence texts.
URL_RULES = (
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("artistic-2.0", "perlfoundation", "perlfoundation org artistic license 2 ?0"),
    ("blueoak-1.0.0", "blueoakcouncil", "blueoakcouncil org license 1 0 0"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd (?:2 clause|license)"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc-by", "creativecommons", f"{CC_LICENSE_URL} by"),
    ("cc-by-nc", "creativecommons", f"{CC_LICENSE_URL} by nc"),
    ("cc-by-nc-nd", "creativecommons", f"{CC_LICENSE_URL} by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", f"{CC_LICENSE_URL} by nc sa"),
    ("cc-by-nd", "creativecommons", f"{CC_LICENSE_URL} by nd"),
    ("cc-by-sa", "creativecommons", f"{CC_LICENSE_URL} by sa"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("lppl", "lppl", "latex project org lppl"),
    ("mit", "mit", "opensource org licenses? mit|mit license org"),
    ("mpl-2.0", "mozilla", "mozilla org mpl 2 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil", "scripts sil org ofl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense", "unlicense org"),
    ("w3c", "w3", "w3 org consortium legal(?: 2015)? copyright software"),
    ("wtfpl", "wtfpl", "wtfpl net"),
)

# Licence names that identify a specific version or variant.
VERSIONED_NAME_RULES = (
    ("0bsd", "bsd", "zero clause bsd|bsd zero clause"),
    ("afl-3.0", "academic", f"academic free {LICENSE} (?:afl )?{VERSION}3(?: 0)?"),
    ("agpl-3.0", "affero", f"(?:gnu )?affero general {PUBLIC} {GNU_VERSION}3(?: 0)?"),
    ("agpl-3.0", "agpl", f"(?:gnu )?agpl {VERSION}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    (
        "agpl-3.0-or-later",
        "affero",
        f"(?:gnu )?affero general {PUBLIC} {GNU_VERSION}3(?: 0)?{OR_LATER}",
    ),
    ("agpl-3.0-or-later", "agpl", f"(?:gnu )?agpl {VERSION}3(?: 0)?{OR_LATER}"),
    ("apache-1.0", "apache", f"apache (?:software )?{LICENSE} {VERSION}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {VERSION}1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?{LICENSE} {VERSION}2(?: 0)?"),
    ("apache-2.0", "apache", f"apache {VERSION}2(?: 0)? {LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"(?:{LICENSE}|identifier|under|under the) apache {VERSION}2(?: 0)?",
    ),
    ("apsl-2.0", "apple", f"apple public source {LICENSE} {VERSION}2(?: 0)?"),
    ("artistic-1.0", "artistic", f"artistic (?:{LICENSE} )?{VERSION}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{LICENSE} )?{VERSION}2 0"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-2-clause", "bsd", f"simplified bsd {LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {LICENSE}|bsd 3 clause clear"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-4-clause", "bsd", f"(?:original|old) bsd {LICENSE}"),
    ("busl-1.1", "busl", "busl 1 1"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc", "commons", f"{ATTRIBUTION} {NON_COMMERCIAL}"),
    (
        "cc-by-nc",
        "namensnennung",
        "namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    ("cc-by-nc", "commerciale", "attribution pas d utilisation commerciale"),
    ("cc-by-nc", "nocomercial", "(?:atribución|reconocimiento) nocomercial"),
    ("cc-by-nc-nd", "cc", "cc by (?:nc nd|nd nc)"),
    ("cc-by-nc-nd", "commons", f"{ATTRIBUTION} {NON_COMMERCIAL} {NO_DERIVATIVES}"),
    (
        "cc-by-nc-nd",
        "namensnennung",
        "namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?",
    ),
    (
        "cc-by-nc-nd",
        "commerciale",
        "attribution pas d utilisation commerciale pas de modification",
    ),
    (
        "cc-by-nc-nd",
        "nocomercial",
        "(?:atribución|reconocimiento) nocomercial sin(?:derivadas|obraderivada)",
    ),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-sa", "commons", f"{ATTRIBUTION} {NON_COMMERCIAL} {SHARE_ALIKE}"),
    (
        "cc-by-nc-sa",
        "namensnennung",
        "namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc-sa",
        "commerciale",
        "attribution pas d utilisation commerciale partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc-sa",
        "nocomercial",
        "(?:atribución|reconocimiento) nocomercial compartirigual",
    ),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nd", "commons", f"{ATTRIBUTION} {NO_DERIVATIVES}"),
    ("cc-by-nd", "namensnennung", "namensnennung keine ?bearbeitung(?:en)?"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-sa", "commons", f"{ATTRIBUTION} {SHARE_ALIKE}"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-sa", "partage", "attribution partage dans les mêmes conditions"),
    ("cc-by-sa", "compartirigual", "(?:atribución|reconocimiento) compartirigual"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0-1.0", "commons", "creative commons zero"),
    ("cddl-1.0", "cddl", f"cddl {VERSION}1 0"),
    ("cddl-1.1", "cddl", f"cddl {VERSION}1 1"),
    ("cdla-permissive", "cdla", "cdla permissive"),
    ("cdla-sharing", "cdla", "cdla sharing"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("ecl-2.0", "educational", f"educational community {LICENSE} {VERSION}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse {PUBLIC} {VERSION}1(?: 0)?"),
    ("epl-1.0", "epl", f"epl {VERSION}1 0"),
    ("epl-2.0", "eclipse", f"eclipse {PUBLIC} {VERSION}2(?: 0)?"),
    ("epl-2.0", "epl", f"epl {VERSION}2 0"),
    ("eupl-1.1", "eupl", f"eupl {VERSION}1 1"),
    ("eupl-1.2", "eupl", f"eupl {VERSION}1 2"),
    ("gfdl-1.2", "gnu", f"gnu free documentation {LICENSE} {VERSION}1 2"),
    ("gfdl-1.3", "gnu", f"gnu free documentation {LICENSE} {VERSION}1 3"),
    ("gfdl-1.3", "gfdl", f"gfdl {VERSION}1 3"),
    ("gpl-1.0", "gnu", f"gnu general {PUBLIC} {GNU_VERSION}1(?: 0)?"),
    ("gpl-2.0", "gnu", f"gnu general {PUBLIC} (?:gpl )?{GNU_VERSION}2(?: 0)?"),
    ("gpl-2.0", "gnu", f"version 2 of the gnu general {PUBLIC}"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl {VERSION}2(?: 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    (
        "gpl-2.0-or-later",
        "gnu",
        f"gnu general {PUBLIC} (?:gpl )?{GNU_VERSION}2(?: 0)?{OR_LATER}",
    ),
    ("gpl-2.0-or-later", "gpl", f"(?:gnu )?gpl {VERSION}2(?: 0)?{OR_LATER}"),
    ("gpl-2.0-or-later", "gplv2", f"gplv2{OR_LATER}"),
    ("gpl-3.0", "gnu", f"gnu general {PUBLIC} (?:gpl )?{GNU_VERSION}3(?: 0)?"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu general {PUBLIC}"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl {VERSION}3(?: 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    (
        "gpl-3.0-or-later",
        "gnu",
        f"gnu general {PUBLIC} (?:gpl )?{GNU_VERSION}3(?: 0)?{OR_LATER}",
    ),
    ("gpl-3.0-or-later", "gpl", f"(?:gnu )?gpl {VERSION}3(?: 0)?{OR_LATER}"),
    ("gpl-3.0-or-later", "gplv3", f"gplv3{OR_LATER}"),
    ("lgpl-2.0", "gnu", f"gnu library general {PUBLIC} {GNU_VERSION}2(?: 0)?"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser general {PUBLIC} {GNU_VERSION}2 1"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl {VERSION}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"(?:gnu )?lesser general {PUBLIC} {GNU_VERSION}2 1{OR_LATER}",
    ),
    ("lgpl-2.1-or-later", "lgpl", f"(?:gnu )?lgpl {VERSION}2 1{OR_LATER}"),
    ("lgpl-3.0", "lesser", f"(?:gnu )?lesser general {PUBLIC} {GNU_VERSION}3(?: 0)?"),
    ("lgpl-3.0", "lgpl", f"(?:gnu )?lgpl {VERSION}3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"(?:gnu )?lesser general {PUBLIC} {GNU_VERSION}3(?: 0)?{OR_LATER}",
    ),
    ("lgpl-3.0-or-later", "lgpl", f"(?:gnu )?lgpl {VERSION}3(?: 0)?{OR_LATER}"),
    ("lppl-1.3", "lppl", f"lppl {VERSION}1 3[abc]?"),
    (
        "mit-0",
        "mit",
        f"mit no attribution|mit 0 {LICENSE}|{LICENSE} (?:identifier )?mit 0",
    ),
    ("mpl-1.1", "mozilla", f"mozilla {PUBLIC} {VERSION}1 1"),
    ("mpl-1.1", "mpl", f"mpl {VERSION}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla {PUBLIC} {VERSION}2(?: 0)?"),
    ("mpl-2.0", "mpl", f"mpl {VERSION}2(?: 0)?"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {LICENSE}) {VERSION}2",
    ),
    ("ofl-1.1", "font", f"(?:sil )?open font {LICENSE} {VERSION}1 1"),
    ("ofl-1.1", "ofl", f"ofl {VERSION}1 1"),
    ("osl-3.0", "osl", f"osl {VERSION}3 0"),
    ("upl-1.0", "upl", f"upl {VERSION}1 0"),
    ("zpl-2.1", "zope", f"zope {PUBLIC} (?:zpl )?{VERSION}2 1"),
)

# Names of licences or licence families.
NAME_RULES = (
    ("afl", "academic", f"academic free {LICENSE}"),
    ("agpl", "affero", f"(?:gnu )?affero (?:gnu )?(?:general {PUBLIC}|gpl)"),
    ("agpl", "agpl", "agpl"),
    ("apache", "apache", f"apache (?:software )?{LICENSE}d?"),
    ("artistic", "artistic", f"(?:perl|clarified) artistic {LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}"),
    ("busl", "license", "business source license"),
    (
        "cc",
        "commons",
        f"creative commons (?:{LICENSE}|lizenz)|licen(?:ce|cia) creative commons",
    ),
    (
        "cc-by",
        "commons",
        f"{ATTRIBUTION}|creative commons (?:namensnennung|atribución|reconocimiento)",
    ),
    ("cddl", "license", "common development and distribution license"),
    ("cdla", "license", "community data license agreement"),
    ("cecill", "cecill", "cecill"),
    ("cpal-1.0", "attribution", f"common public attribution {LICENSE}"),
    ("cpl-1.0", "license", "common public license"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("elastic", "elastic", f"elastic {LICENSE}"),
    ("epl", "eclipse", f"eclipse {PUBLIC}"),
    ("erlpl-1.1", "erlang", f"erlang {PUBLIC}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("eupl", "eupl", "eupl"),
    ("eupl", "licence", "european union public licence"),
    ("fal", "license", "free art license"),
    ("fal", "licence", "licence art libre"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE}"),
    ("gfdl", "gfdl", "gfdl"),
    ("gfdl", "gnu", f"gnu (?:free documentation {LICENSE}|fdl)"),
    (
        "gpl",
        "gnu",
        f"gnu (?:general )?{PUBLIC}|licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    ("gpl", "gpl", f"gnu gpl|gpl {LICENSE}d?|(?<=under the )gpl"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm {PUBLIC}"),
    ("isc", "isc", f"isc {LICENSE}d?|{LICENSE} (?:identifier )?isc"),
    ("lgpl", "gnu", f"gnu library general {PUBLIC}"),
    ("lgpl", "lesser", f"(?:gnu )?lesser (?:gnu )?(?:general {PUBLIC}|gpl)"),
    ("lgpl", "lgpl", "lgpl"),
    ("lppl", "latex", f"latex project {PUBLIC}"),
    ("mit", "expat", f"expat {LICENSE}"),
    (
        "mit",
        "mit",
        f"mit (?:x11 |style )?{LICENSE}d?|{LICENSE} (?:identifier )?mit|{LICENSE}d under mit",
    ),
    ("mpl", "mozilla", f"mozilla {PUBLIC}"),
    ("ms-pl", "microsoft", f"microsoft {PUBLIC}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE}"),
    ("npl", "netscape", f"netscape {PUBLIC}"),
    ("odbl-1.0", "database", f"open database {LICENSE}"),
    ("odbl-1.0", "odbl", "odbl"),
    ("odc-by-1.0", "commons", f"open data commons attribution {LICENSE}"),
    ("ofl", "font", f"open font {LICENSE}"),
    ("ogl", "licence", "open government licence"),
    ("oldap", "openldap", f"openldap {PUBLIC}"),
    ("openrail", "openrail", "openrail"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("opl", "publication", f"open publication {LICENSE}"),
    ("osl", "license", "open software license"),
    ("pddl-1.0", "dedication", f"public domain dedication and {LICENSE}"),
    ("perl", "perl", "under the same terms as perl itself"),
    ("php", "php", f"the php {LICENSE}"),
    (
        "polyform",
        "polyform",
        f"polyform (?:{NON_COMMERCIAL}|small business|shield|strict|perimeter)",
    ),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("psf-2.0", "python", f"python software foundation {LICENSE}"),
    ("qpl-1.0", "license", "q public license"),
    ("rpl", "reciprocal", f"reciprocal {PUBLIC}"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE}|under the same terms as ruby"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("sspl-1.0", "license", "server side public license"),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}"),
    ("unlicense", "unlicense", "unlicense"),
    ("upl-1.0", "permissive", f"universal permissive {LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:and document |notice and )?|document ){LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
)

# Notices that reserve, restrict or waive rights without naming a licence.
NOTICE_RULES = (
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "no-ai-training",
        "train",
        "not be used to train (?:any )?(?:ai|artificial intelligence|machine learning)",
    ),
    (
        "no-ai-training",
        "mining",
        "text and data mining (?:rights )?(?:is |are )?(?:reserved|prohibited|not permitted)",
    ),
    (
        "no-redistribution",
        "prohibited",
        f"unauthori[sz]ed (?:copying|reproduction){WORD_GAP} prohibited",
    ),
    ("no-redistribution", "redistributed", f"may not be{WORD_GAP} redistributed"),
    ("no-redistribution", "reproduced", "no part of this [^ ]+ may be reproduced"),
    (
        "non-commercial",
        "commercial",
        "for (?:personal (?:and )?)?non commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "noncommercial",
        "for (?:personal (?:and )?)?noncommercial (?:use|purposes) only",
    ),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    ),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
)


class Signature(NamedTuple):
    """A detection rule. Its matches suppress nested matches of equal or lower ``priority``."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float
    is_base: bool = False


SIGNATURES = (
    *(Signature(*rule, priority=5, confidence=1.0) for rule in LICENSE_TEXT_RULES),
    *(Signature(*rule, priority=4, confidence=0.95) for rule in URL_RULES),
    *(Signature(*rule, priority=3, confidence=0.9) for rule in VERSIONED_NAME_RULES),
    *(Signature(*rule, priority=2, confidence=0.75) for rule in NAME_RULES),
    *(
        Signature(*rule, priority=2, confidence=0.75, is_base=True)
        for rule in BASE_PHRASES
    ),
    *(Signature(*rule, priority=1, confidence=0.5) for rule in NOTICE_RULES),
)
