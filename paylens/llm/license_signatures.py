"""License and usage restriction signatures, ordered from strongest to weakest evidence.

Each pattern is a regular expression over normalized text: lowercase words separated by single spaces, with no
punctuation, so "Apache-2.0" becomes "apache 2 0". Patterns match whole words only, and "..." matches up to eight words.
The keyword acts as a prefilter: a pattern runs only on texts that contain it, so every match must include the keyword
at the start of a word.
"""

from collections.abc import Iterable
from typing import NamedTuple


class Signature(NamedTuple):
    """A detection rule that assigns ``label`` to matching text.

    A rule whose label is None only suppresses other matches. ``is_base`` labels are reported even when suppressed.
    """

    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float
    is_base: bool = False


# Negations and other false positives that resemble a license grant.
NEGATIONS = (
    (None, "not licen", r"not licen[cs]ed under(?: \S+){1,7}"),
    (None, "not released under", r"not released under(?: \S+){1,7}"),
    (None, "not available under", r"not available under(?: \S+){1,7}"),
    (None, "not covered by", r"not covered by(?: \S+){1,7}"),
    (
        None,
        "no longer",
        r"no longer (?:licen[cs]ed|available|distributed) under(?: \S+){1,7}",
    ),
    (None, "public domain", r"(?:not|never) (?:yet )?(?:in )?(?:the )?public domain"),
    (
        None,
        "compatible with",
        r"compatible with (?:the )?(?:gnu )?[al]?gpl(?: ?v?[23](?: [01])?)?",
    ),
    (
        None,
        "incompatible with",
        r"incompatible with (?:the )?(?:gnu )?[al]?gpl(?: ?v?[23](?: [01])?)?",
    ),
    (None, "gpl compatible", r"(?:gnu )?gpl compatible"),
    (None, "cc by", r"cc by (?:e ?mail|post|fax|mistake|accident|default)"),
)

# Machine-readable SPDX tags and license URLs.
SPDX_IDENTIFIERS = (
    ("mit", "spdx", r"spdx license identifier mit"),
    ("mit-0", "spdx", r"spdx license identifier mit 0"),
    ("apache-2", "spdx", r"spdx license identifier apache 2 0"),
    ("bsd-2-clause", "spdx", r"spdx license identifier bsd 2 clause"),
    ("bsd-3-clause", "spdx", r"spdx license identifier bsd 3 clause"),
    ("gpl-2", "spdx", r"spdx license identifier gpl 2 0(?: only| or later)?"),
    ("gpl-3", "spdx", r"spdx license identifier gpl 3 0(?: only| or later)?"),
    ("lgpl-2.1", "spdx", r"spdx license identifier lgpl 2 1(?: only| or later)?"),
    ("lgpl-3", "spdx", r"spdx license identifier lgpl 3 0(?: only| or later)?"),
    ("agpl-3", "spdx", r"spdx license identifier agpl 3 0(?: only| or later)?"),
    ("mpl-2", "spdx", r"spdx license identifier mpl 2 0"),
    ("isc", "spdx", r"spdx license identifier isc"),
    ("zlib", "spdx", r"spdx license identifier zlib"),
    ("boost-1", "spdx", r"spdx license identifier bsl 1 0"),
    ("postgresql", "spdx", r"spdx license identifier postgresql"),
    ("python-2", "spdx", r"spdx license identifier (?:python|psf) 2 0"),
    ("ncsa", "spdx", r"spdx license identifier ncsa"),
    ("x11", "spdx", r"spdx license identifier x11"),
    (
        "proprietary",
        "spdx",
        r"spdx license identifier (?:licenseref )?(?:proprietary|unlicensed)",
    ),
    ("mit", "opensource org", r"opensource org licenses? mit(?: license)?"),
    ("bsd-2-clause", "opensource org", r"opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org", r"opensource org licenses? bsd 3 clause"),
    ("isc", "opensource org", r"opensource org licenses? isc"),
    ("apache-2", "apache org", r"apache org licenses license 2 0"),
    ("gpl-2", "gnu org", r"gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3", "gnu org", r"gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu org", r"gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3", "gnu org", r"gnu org licenses lgpl 3 0"),
    ("agpl-3", "gnu org", r"gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu org", r"gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2", "mozilla org", r"mozilla org (?:en us )?mpl 2 0"),
    ("epl-1", "eclipse org", r"eclipse org legal epl v10"),
    ("epl-2", "eclipse org", r"eclipse org legal epl (?:v20|2 0)"),
    ("boost-1", "boost org", r"boost org license 1 0"),
    ("ofl", "sil org", r"sil org ofl"),
    ("odbl", "opendatacommons", r"opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", r"opendatacommons org licenses by"),
    ("pddl", "opendatacommons", r"opendatacommons org licenses pddl"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa"),
    (
        "cc-by-nc-nd",
        "creativecommons",
        r"creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc0", "creativecommons", r"creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", r"creativecommons org publicdomain mark"),
)

# Distinctive phrases from license texts and their standard notices.
LICENSE_TEXTS = (
    (
        "mit",
        "hereby granted",
        r"permission is hereby granted free of charge to any person obtaining a copy of this",
    ),
    (
        "mit",
        "substantial portions",
        r"permission notice shall be included in all copies or substantial portions",
    ),
    (
        "apache-2",
        "compliance with",
        r"apache licen[cs]e version 2 0 ... except in compliance with the licen[cs]e",
    ),
    (
        "apache-2",
        "apache software foundation",
        r"licensed to the apache software foundation asf under one or more",
    ),
    (
        "bsd",
        "redistribution and use",
        r"redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd-3-clause",
        "endorse or promote",
        r"neither the name of ... nor the names of ... to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising materials",
        r"all advertising materials mentioning features or use of this software",
    ),
    (
        "isc",
        "with or without fee",
        r"for any purpose with or without fee is hereby granted provided that the above",
    ),
    (
        "0bsd",
        "with or without fee",
        r"for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "zlib",
        "misrepresented",
        r"the origin of this software must not be misrepresented",
    ),
    (
        "boost-1",
        "person or organization",
        r"free of charge to any person or organization obtaining a copy",
    ),
    (
        "gpl-2",
        "either version 2",
        r"gnu general public licen[cs]e as published by ... either version 2",
    ),
    (
        "gpl-3",
        "either version 3",
        r"gnu general public licen[cs]e as published by ... either version 3",
    ),
    (
        "lgpl-2",
        "either version 2",
        r"gnu library general public licen[cs]e as published by ... either version 2",
    ),
    (
        "lgpl-2.1",
        "either version 2",
        r"gnu lesser general public licen[cs]e as published by ... either version 2 1",
    ),
    (
        "lgpl-3",
        "either version 3",
        r"gnu lesser general public licen[cs]e as published by ... either version 3",
    ),
    (
        "agpl-3",
        "either version 3",
        r"gnu affero general public licen[cs]e as published by ... either version 3",
    ),
    (
        "gfdl",
        "invariant sections",
        r"with no invariant sections no front cover texts and no back cover texts",
    ),
    (
        "mpl-2",
        "copy of the mpl",
        r"if a copy of the mpl was not distributed with this file",
    ),
    (
        "unlicense",
        "unencumbered",
        r"free and unencumbered software released into the public domain",
    ),
    (
        "cc0",
        "has waived all",
        r"has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "ofl",
        "font software",
        r"free of charge to any person obtaining a copy of the font software",
    ),
    ("beerware", "buy me a beer", r"you can buy me a beer in return"),
    ("json", "good not evil", r"the software shall be used for good not evil"),
    (
        "postgresql",
        "without a written",
        r"for any purpose without fee and without a written agreement is hereby",
    ),
    (
        "hpnd",
        "without fee",
        r"for any purpose and without fee is hereby granted provided that the above copyright",
    ),
    (
        "fsf-all-permissive",
        "without royalty",
        r"are permitted in any medium without royalty provided the copyright",
    ),
    (
        "verbatim-only",
        "verbatim cop",
        r"verbatim copying and distribution of this entire article (?:is|are) permitted",
    ),
    (
        "cc-by",
        "unrestricted use",
        r"permits unrestricted use distribution and reproduction in any medium provided",
    ),
    (
        "cc-by-nc",
        "reproduction in any",
        r"non ?commercial use distribution and reproduction in any medium provided",
    ),
    (
        "ogl-uk",
        "public sector information",
        r"contains public sector information licensed under the open government",
    ),
    (
        "us-government-work",
        "government",
        r"is a work of the (?:u s|us|united states) (?:federal )?government",
    ),
)

# The three base phrases, whose labels are always reported.
BASE_PHRASES = (
    ("mit", "under the mit license", r"under the mit license"),
    ("apache-2", "apache license version 2", r"apache license version 2"),
    ("cc-by-nc", "cc by nc", r"cc by nc"),
)

# Names that identify a specific license.
LICENSE_NAMES = (
    ("mit", "mit licen", r"mit licen[cs]ed?"),
    ("mit", "expat licen", r"expat licen[cs]e"),
    ("mit", "licen", r"licen[cs](?:e|ed under(?: the)?) mit"),
    ("mit-0", "mit no attribution", r"mit no attribution(?: licen[cs]e)?"),
    ("x11", "x11 licen", r"x11 licen[cs]e"),
    (
        "apache-2",
        "apache",
        r"apache (?:software |public )?licen[cs]e (?:version |v ?)?2(?: 0)?",
    ),
    ("apache-2", "apache", r"apache (?:v ?)?2(?: 0)? licen[cs]ed?"),
    ("apache-2", "apache", r"(?:under(?: the)?|licen[cs]e) apache (?:v ?)?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[cs]e (?:version |v ?)?1 1"),
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "zero clause", r"(?:bsd zero clause|zero clause bsd)(?: licen[cs]e)?"),
    (
        "bsd-2-clause",
        "clause",
        r"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: licen[cs]e)?",
    ),
    ("bsd-2-clause", "licen", r"(?:simplified bsd|freebsd) licen[cs]e"),
    (
        "bsd-3-clause",
        "clause",
        r"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: licen[cs]e)?",
    ),
    ("bsd-3-clause", "bsd licen", r"(?:new|modified|revised) bsd licen[cs]e"),
    (
        "bsd-4-clause",
        "clause",
        r"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: licen[cs]e)?",
    ),
    ("bsd-4-clause", "bsd licen", r"(?:original|old) bsd licen[cs]e"),
    ("isc", "isc licen", r"isc licen[cs]ed?"),
    ("zlib", "zlib", r"zlib (?:libpng )?licen[cs]e"),
    ("boost-1", "boost software", r"boost software licen[cs]e(?: version 1 0)?"),
    ("ncsa", "ncsa", r"ncsa (?:open source )?licen[cs]e"),
    ("postgresql", "postgresql licen", r"postgresql licen[cs]e"),
    ("python-2", "licen", r"(?:python software foundation|psf) licen[cs]e"),
    ("php-3", "php licen", r"php licen[cs]e"),
    ("ruby", "ruby licen", r"ruby licen[cs]e"),
    ("openssl", "openssl licen", r"openssl licen[cs]e"),
    ("unicode", "unicode", r"unicode (?:inc )?licen[cs]e"),
    ("w3c", "w3c", r"w3c (?:software (?:notice )?(?:and )?)?(?:document )?licen[cs]e"),
    ("upl-1", "universal permissive", r"universal permissive licen[cs]e"),
    ("blueoak-1", "blue oak", r"blue oak model licen[cs]e"),
    ("afl-3", "academic free", r"academic free licen[cs]e"),
    ("ecl-2", "educational community", r"educational community licen[cs]e"),
    ("osl-3", "open software licen", r"open software licen[cs]e"),
    ("zpl", "zope public", r"zope public licen[cs]e"),
    ("mulan-psl-2", "mulan", r"mulan (?:psl|permissive software licen[cs]e)"),
    ("artistic-1", "artistic licen", r"artistic licen[cs]e (?:version |v ?)?1(?: 0)?"),
    ("artistic-2", "artistic licen", r"artistic licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("perl", "perl itself", r"same terms as perl itself"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("beerware", "beer", r"beer ?ware licen[cs]e"),
    (
        "gpl-1",
        "general public",
        r"(?:gnu )?general public licen[cs]e (?:gpl )?(?:version |v ?)?1(?: 0)?",
    ),
    (
        "gpl-2",
        "general public",
        r"(?:gnu )?general public licen[cs]e (?:gpl )?(?:version |v ?)?2(?: 0)?",
    ),
    ("gpl-2", "general public", r"version 2 of the (?:gnu )?general public licen[cs]e"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl ?(?:version |v ?)?2(?: 0)?"),
    (
        "gpl-3",
        "general public",
        r"(?:gnu )?general public licen[cs]e (?:gpl )?(?:version |v ?)?3(?: 0)?",
    ),
    ("gpl-3", "general public", r"version 3 of the (?:gnu )?general public licen[cs]e"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl ?(?:version |v ?)?3(?: 0)?"),
    (
        "lgpl-2",
        "library general",
        r"(?:gnu )?library general public licen[cs]e(?: (?:version |v ?)?2(?: 0)?)?",
    ),
    ("lgpl-2", "lgpl", r"(?:gnu )?lgpl ?(?:version |v ?)?2(?: 0)?"),
    (
        "lgpl-2.1",
        "lesser general",
        r"(?:gnu )?lesser general public licen[cs]e (?:lgpl )?(?:version |v ?)?2(?: 1)?",
    ),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?(?:version |v ?)?2 1"),
    (
        "lgpl-3",
        "lesser general",
        r"(?:gnu )?lesser general public licen[cs]e (?:lgpl )?(?:version |v ?)?3(?: 0)?",
    ),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl ?(?:version |v ?)?3(?: 0)?"),
    (
        "agpl-3",
        "affero",
        r"(?:gnu )?affero (?:general public licen[cs]e|gpl) (?:agpl )?(?:version |v ?)?3(?: 0)?",
    ),
    ("agpl-3", "agpl", r"(?:gnu )?agpl ?(?:version |v ?)?3(?: 0)?"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e"),
    ("gfdl", "gfdl", r"gfdl"),
    ("gfdl", "gnu fdl", r"gnu fdl"),
    ("mpl-1.1", "mozilla public", r"mozilla public licen[cs]e (?:version |v ?)?1 1"),
    ("mpl-1.1", "mpl", r"mpl (?:v ?)?1 1"),
    ("mpl-2", "mozilla public", r"mozilla public licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("mpl-2", "mpl", r"mpl (?:v ?)?2(?: 0)?"),
    ("epl-1", "eclipse public", r"eclipse public licen[cs]e (?:version |v ?)?1(?: 0)?"),
    ("epl-2", "eclipse public", r"eclipse public licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("epl-1", "epl", r"epl (?:v ?)?1 0"),
    ("epl-2", "epl", r"epl (?:v ?)?2 0"),
    ("bsd-3-clause", "eclipse distribution", r"eclipse distribution licen[cs]e"),
    ("cddl", "common development", r"common development and distribution licen[cs]e"),
    ("cddl", "cddl", r"cddl (?:1 [01]|licen[cs]e|header)"),
    ("cpl-1", "common public", r"common public licen[cs]e"),
    ("cpal-1", "common public", r"common public attribution licen[cs]e"),
    ("eupl", "european union public", r"european union public licen[cs]e"),
    ("eupl", "eupl", r"eupl (?:v ?)?1 [012]"),
    ("cecill", "cecill", r"cecill(?: [bc])?"),
    ("ms-pl", "microsoft public", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[cs]e"),
    ("apsl", "apple public", r"apple public source licen[cs]e"),
    ("ipl-1", "ibm public", r"ibm public licen[cs]e"),
    ("qpl-1", "q public", r"q public licen[cs]e"),
    ("lppl", "latex project", r"latex project public licen[cs]e"),
    ("sleepycat", "sleepycat", r"sleepycat (?:public )?licen[cs]e"),
    ("nasa-1.3", "nasa open", r"nasa open source agreement"),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e"),
    ("ofl", "ofl 1", r"ofl 1 [01]"),
    ("sspl-1", "server side public", r"server side public licen[cs]e"),
    ("sspl-1", "sspl", r"sspl(?: v?1)?"),
    ("busl-1.1", "business source", r"business source licen[cs]e"),
    ("busl-1.1", "busl 1", r"busl 1 1"),
    ("elastic-2", "elastic licen", r"elastic licen[cs]e"),
    ("fsl", "functional source", r"functional source licen[cs]e"),
    ("commons-clause", "commons clause", r"commons clause"),
    ("polyform-noncommercial", "polyform", r"polyform non ?commercial"),
    ("polyform-shield", "polyform", r"polyform shield"),
    ("hippocratic", "hippocratic licen", r"hippocratic licen[cs]e"),
    ("openrail", "open", r"(?:creativeml |bigscience )?open ?rail (?:m|licen[cs]e)"),
    ("odbl", "open database", r"open database licen[cs]e"),
    ("odbl", "odbl", r"odbl"),
    ("odc-by", "open data commons", r"open data commons attribution"),
    ("odc-by", "odc by", r"odc by"),
    ("pddl", "public domain dedication", r"public domain dedication and licen[cs]e"),
    (
        "cdla-permissive",
        "permissive",
        r"(?:cdla|community data licen[cs]e agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        r"(?:cdla|community data licen[cs]e agreement) sharing",
    ),
    ("ogl-uk", "open government licen", r"open government licen[cs]e"),
    ("ogl-canada", "open government licen", r"open government licen[cs]e canada"),
    ("etalab-2", "licence ouverte", r"licence ouverte"),
    ("dl-de", "datenlizenz", r"datenlizenz deutschland"),
    ("free-art", "licen", r"free art licen[cs]e|licence art libre"),
    ("opl", "open publication", r"open publication licen[cs]e"),
    ("cc0", "cc0", r"cc0(?: 1 0)?"),
    ("cc0", "zero", r"(?:cc|creative commons) zero"),
    ("cc-by", "cc by", r"cc by"),
    ("cc-by-sa", "cc by sa", r"cc by sa"),
    ("cc-by-nd", "cc by nd", r"cc by nd"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa"),
    ("cc-by-nc-nd", "cc by n", r"cc by (?:nc nd|nd nc)"),
    (
        "cc-by",
        "creative commons",
        r"creative commons (?:licen[cs]e )?(?:attribution|by)",
    ),
    (
        "cc-by-sa",
        "attribution",
        r"(?:creative commons (?:licen[cs]e )?)?attribution share ?alike",
    ),
    (
        "cc-by-nd",
        "attribution",
        r"(?:creative commons (?:licen[cs]e )?)?attribution no ?deriv(?:s|atives?)",
    ),
    (
        "cc-by-nc",
        "attribution",
        r"(?:creative commons (?:licen[cs]e )?)?attribution non ?commercial",
    ),
    (
        "cc-by-nc-sa",
        "attribution",
        r"(?:creative commons (?:licen[cs]e )?)?attribution non ?commercial share ?alike",
    ),
    (
        "cc-by-nc-nd",
        "attribution",
        r"(?:creative commons (?:licen[cs]e )?)?attribution non ?commercial no ?deriv\S*",
    ),
    ("cc-by-sa", "creative commons", r"creative commons (?:licen[cs]e )?by sa"),
    ("cc-by-nd", "creative commons", r"creative commons (?:licen[cs]e )?by nd"),
    ("cc-by-nc", "creative commons", r"creative commons (?:licen[cs]e )?by nc"),
    ("cc-by-nc-sa", "creative commons", r"creative commons (?:licen[cs]e )?by nc sa"),
    ("cc-by-nc-nd", "creative commons", r"creative commons (?:licen[cs]e )?by nc nd"),
    ("cc-by", "namensnennung", r"commons (?:lizenz )?namensnennung"),
    (
        "cc-by-sa",
        "namensnennung",
        r"(?:commons (?:lizenz )?)?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nd",
        "namensnennung",
        r"(?:commons (?:lizenz )?)?namensnennung keine bearbeitung(?:en)?",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        r"(?:commons (?:lizenz )?)?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-sa",
        "partage dans",
        r"(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nd",
        "pas de modification",
        r"(?:creative commons )?attribution pas de modification",
    ),
    (
        "cc-by-nc",
        "attribution pas",
        r"(?:creative commons )?attribution pas d[ ’]utilisation commerciale",
    ),
    ("cc-by", "commons", r"commons (?:atribución|reconocimiento)"),
    (
        "cc-by-sa",
        "compartir",
        r"(?:commons )?(?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nd",
        "sin",
        r"(?:commons )?(?:atribución|reconocimiento) sin ?(?:obras? ?)?derivadas?",
    ),
    (
        "cc-by-nc",
        "nocomercial",
        r"(?:commons )?(?:atribución|reconocimiento) nocomercial",
    ),
)

# License family names that do not specify a version or variant.
LICENSE_FAMILIES = (
    ("apache", "apache", r"apache (?:software )?licen[cs]e"),
    ("bsd", "bsd", r"bsd (?:style |like )?licen[cs]ed?"),
    ("gpl", "general public licen", r"(?:gnu )?general public licen[cs]e"),
    ("gpl", "gpl", r"gnu gpl|under (?:the )?gpl|gpl licen[cs]ed?"),
    ("gpl", "licence publique", r"licence publique générale(?: gnu)?"),
    ("gpl", "licencia pública", r"licencia pública general(?: de gnu)?"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[cs]e"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("agpl", "affero", r"(?:gnu )?affero (?:general public licen[cs]e|gpl)"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("mpl", "mozilla public", r"mozilla public licen[cs]e"),
    ("epl", "eclipse public", r"eclipse public licen[cs]e"),
    ("artistic", "artistic licen", r"(?:under the|perl) artistic licen[cs]e"),
    (
        "creative-commons",
        "creative commons",
        r"creative commons (?:licen[cs]ed?|lizenz)",
    ),
    (
        "creative-commons",
        "creative commons",
        r"(?:licence|licencia(?: de)?|licenza|licença) creative commons",
    ),
    ("creative-commons", "some rights", r"some rights reserved"),
    (
        "public-domain",
        "public domain",
        r"(?:released|placed|dedicated|is|are) (?:in|into|to) the public domain",
    ),
    ("public-domain", "public domain mark", r"public domain mark"),
    ("public-domain", "no rights", r"no rights reserved"),
    ("public-domain", "no known copyright", r"no known copyright restrictions"),
    ("public-domain", "gemeinfrei", r"(?:ist|sind) gemeinfrei"),
    ("public-domain", "domaine public", r"(?:est|placée?) dans le domaine public"),
    ("public-domain", "dominio público", r"(?:es de|está en el) dominio público"),
)

# Notices that reserve rights or restrict use.
RIGHTS_RESERVED_NOTICES = (
    ("all-rights-reserved", "all rights", r"all rights (?:are )?reserved"),
    ("all-rights-reserved", "alle rechte", r"alle rechte vorbehalten"),
    ("all-rights-reserved", "tous droits", r"tous droits r[ée]serv[ée]s"),
    (
        "all-rights-reserved",
        "derechos",
        r"todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "tutti i diritti", r"tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "todos os direitos", r"todos os direitos reservados"),
    ("all-rights-reserved", "alle rechten", r"alle rechten voorbehouden"),
    ("all-rights-reserved", "wszelkie prawa", r"wszelkie prawa zastrzeżone"),
    (
        "no-redistribution",
        "no part of this",
        r"no part of this ... may be (?:reproduced|copied)",
    ),
    (
        "no-redistribution",
        "may not be",
        r"may not be (?:published broadcast rewritten or )?redistributed",
    ),
    (
        "no-redistribution",
        "without",
        r"(?:not be reproduced|reproduction) ... without (?:the )?(?:prior )?written",
    ),
    (
        "no-redistribution",
        "unauthori",
        r"unauthori[sz]ed (?:copying|reproduction|distribution) ... prohibited",
    ),
    ("no-redistribution", "do not", r"do not (?:copy or )?(?:re)?distribute"),
    ("no-redistribution", "nachdruck", r"nachdruck (?:verboten|nur mit genehmigung)"),
    ("no-redistribution", "reproduction interdite", r"reproduction interdite"),
    ("no-redistribution", "prohibida", r"prohibida (?:su|la) reproducción"),
    (
        "non-commercial",
        "use only",
        r"for (?:personal (?:and )?)?non ?commercial use only",
    ),
    (
        "non-commercial",
        "commercial",
        r"not for commercial use|commercial use is (?:prohibited|not permitted)",
    ),
    ("non-commercial", "personal use", r"for (?:your )?personal use only"),
    (
        "research-only",
        "only",
        r"for (?:academic|research|educational) (?:use|purposes) only",
    ),
    (
        "proprietary",
        "proprietary",
        r"proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "trade secret", r"contains (?:\S+ )?trade secrets?"),
    ("proprietary", "end user licen", r"end user licen[cs]e agreement"),
    ("proprietary", "not sold", r"is licen[cs]ed not sold"),
    (
        "no-model-training",
        "not be used",
        r"not be used (?:to train|for training) (?:any )?(?:ai|machine learning)",
    ),
    (
        "no-model-training",
        "data mining",
        r"(?:rights|reserved) ... text and data mining",
    ),
)


def _build_signatures(
    priority: int, confidence: float, rules: Iterable[tuple], is_base: bool = False
) -> list[Signature]:
    return [Signature(*rule, priority, confidence, is_base) for rule in rules]


SIGNATURES = (
    *_build_signatures(6, 0.0, NEGATIONS),
    *_build_signatures(5, 1.0, SPDX_IDENTIFIERS),
    *_build_signatures(4, 0.95, LICENSE_TEXTS),
    *_build_signatures(3, 0.9, BASE_PHRASES, is_base=True),
    *_build_signatures(3, 0.9, LICENSE_NAMES),
    *_build_signatures(2, 0.7, LICENSE_FAMILIES),
    *_build_signatures(1, 0.6, RIGHTS_RESERVED_NOTICES),
)
