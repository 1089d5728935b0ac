"""Signatures of software and content licenses.

Patterns are written for texts reduced to words: A-Z in lower case, one space
between words, no punctuation, so "Version 2.0" reads "version 2 0". A rule is
(label, keyword, pattern); in every match of the pattern, the keyword starts a word. Levels
rank the rules: wording that only one license uses, then full names, then mere mentions.
"""

from __future__ import annotations

NAME, WORDING, MENTION = 2, 3, 1
V = "(?:version |v |v)?"

# Sentences and titles that belong to one license.
WORDINGS = [
    ("agpl", "affero", "gnu affero general public license as published by the free software foundation"),
    ("agpl", "affero", "remote network interaction use with the gnu (?:affero )?general public license"),
    ("apache-1.1", "apache", "products derived from this software may not be called apache"),
    ("apache-2.0", "apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance"),
    ("apache-2.0", "apache", "apache license version 2 0 january 2004"),
    ("apache-2.0", "apache", "apache org licenses license 2 0(?: txt| html)?"),
    ("artistic", "artistic", "the intent of this document is to state the conditions under which a package may be copied.{0,400}? artistic control"),
    ("artistic", "artistic", "the artistic license 2 0 copyright c 2000 2006 the perl foundation"),
    ("beerware", "beer", "if we meet some day and you think this stuff is worth it you can buy me a beer(?: in return)?"),
    ("boost", "boost", "boost software license version 1 0 august 17th 2003"),
    ("boost", "boost", "boost org license 1 0 txt"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "neither the name of .{1,200}? may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display"),
    ("0bsd", "without fee", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software"),
    ("cc0", "waive", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("cc0", "publicdomain", "creativecommons org publicdomain zero 1 0"),
    ("cddl", "common development", "common development and distribution license cddl version 1 [01]"),
    ("cecill", "cecill", "ce logiciel est regi par la licence cecill"),
    ("cpl", "common public", "the accompanying program is provided under the terms of this common public license"),
    ("epl", "eclipse", "the accompanying program is provided under the terms of this eclipse public license"),
    ("epl", "eclipse", "eclipse org legal epl (?:v10|v20|2 0)(?: html)?"),
    ("eupl", "european", "european union public licen[cs]e v 1 [0-2]"),
    ("gfdl", "documentation", "copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts and no back cover texts"),
    ("gpl", "free software", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "copyleft", "the gnu general public license is a free copyleft license"),
    ("gpl", "gnu org", "gnu org licenses (?:old licenses )?gpl(?: [23] 0)?(?: html| txt)?"),
    ("isc", "without fee", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("lgpl", "lesser", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("lgpl", "library", "under the terms of the gnu library general public license as published by the free software foundation"),
    ("lppl", "latex", "distributed and or modified under the conditions of the latex project public license"),
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "substantial", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit", "opensource org", "opensource org licenses mit(?: license)?(?: php)?"),
    ("mpl", "mozilla", "subject to the terms of the mozilla public license v 2 0"),
    ("mpl", "mozilla", "contents of this file are subject to the mozilla public license version 1 [01]"),
    ("mpl", "mozilla", "mozilla org mpl(?: 2 0)?"),
    ("ms-pl", "microsoft", "microsoft public license ms pl this license governs use of the accompanying software"),
    ("ncsa", "illinois", "university of illinois ncsa open source license"),
    ("odbl", "database", "this database is made available under the open database license"),
    ("ofl", "font", "this font software is licensed under the sil open font license"),
    ("openssl", "openssl", "this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("php", "php", "this product includes php software freely available from"),
    ("postgresql", "written agreement", "without a written agreement is hereby granted provided that the above copyright notice and this paragraph"),
    ("psf", "python software", "python software foundation license version 2"),
    ("sspl", "server side", "server side public license version 1 october 16 2018"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("upl", "universal permissive", "the universal permissive license upl version 1 0"),
    ("w3c", "w3c", "this work is being provided by the copyright holders under the following license w3c"),
    ("wtfpl", "what the fuck", "do what the fuck you want to public license"),
    ("zlib", "as is", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("zpl", "zope", "zope public license zpl version 2 [01]"),
]

# Full names.
NAMES = [
    ("agpl", "affero", f"(?:gnu )?affero (?:general public|gpl) license(?: {V}3(?: 0)?)?"),
    ("agpl", "agpl", "(?:gnu )?agpl(?:v| v| version | )?3(?: 0)?(?: or later| only)?"),
    ("afl", "academic free", f"academic free license(?: {V}[123](?: [0-2])?)?"),
    ("apache-1.1", "apache", f"apache software license {V}1 1"),
    ("apache-2.0", "apache", f"(?:the )?apache (?:software |public )?licen[cs]e {V}2(?: 0)?"),
    ("apache-2.0", "apache", "apache 2(?: 0)?(?: licen[cs]ed?)?"),
    ("apsl", "apple public", f"apple public source license(?: {V}[12](?: [0-2])?)?"),
    ("artistic", "artistic", f"(?:perl )?artistic license(?: {V}[12](?: 0)?)?"),
    ("boost", "boost", f"boost software license(?: {V}1(?: 0)?)?"),
    ("bsd-2-clause", "bsd", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: license)?"),
    ("bsd-2-clause", "freebsd", "freebsd license"),
    ("bsd-3-clause", "bsd", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)(?: license)?"),
    ("bsd-4-clause", "bsd", "(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: license)?"),
    ("0bsd", "0bsd", "0bsd(?: license)?"),
    ("0bsd", "zero clause", "(?:zero clause bsd|bsd zero clause)(?: license)?"),
    ("busl", "business source", f"business source license(?: {V}1 1)?"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "creative commons", "creative commons (?:zero|0)(?: 1 0)?(?: universal)?"),
    ("cddl", "common development", f"common development and distribution license(?: {V}1(?: [01])?)?"),
    ("cecill", "cecill", f"(?:licence |license )?cecill(?: [bc])?(?: {V}[12](?: [01])?)?(?: license)?"),
    ("cpl", "common public", f"common public license(?: {V}1(?: 0)?)?"),
    ("ecl", "educational community", f"educational community license(?: {V}[12](?: 0)?)?"),
    ("elastic", "elastic license", f"elastic license(?: {V}2(?: 0)?)?"),
    ("epl", "eclipse", f"eclipse public license(?: {V}[12](?: 0)?)?"),
    ("eupl", "european", f"european union public licen[cs]e(?: {V}1(?: [0-2])?)?"),
    ("eupl", "eupl", f"eupl(?: {V}1(?: [0-2])?)?"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation license(?: {V}1(?: [1-3])?)?"),
    ("gpl-1.0", "general public", f"(?:gnu )?general public license {V}1(?: 0)?"),
    ("gpl-2.0", "general public", f"(?:gnu )?general public license {V}2(?: 0)?(?: or (?:any )?later(?: version)?| only)?"),
    ("gpl-3.0", "general public", f"(?:gnu )?general public license {V}3(?: 0)?(?: or (?:any )?later(?: version)?| only)?"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl(?:v| v| version | )?2(?: 0)?(?: or later| only)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl(?:v| v| version | )?3(?: 0)?(?: or later| only)?"),
    ("hippocratic", "hippocratic", f"hippocratic license(?: {V}[123](?: [01])?)?"),
    ("ipl", "ibm public", f"ibm public license(?: {V}1(?: 0)?)?"),
    ("isc", "isc", "(?:the )?isc license"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser general public license {V}2(?: 1)?(?: or (?:any )?later(?: version)?| only)?"),
    ("lgpl-3.0", "lesser", f"(?:gnu )?lesser general public license {V}3(?: 0)?(?: or (?:any )?later(?: version)?| only)?"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public license"),
    ("lgpl", "library", f"(?:gnu )?library general public license(?: {V}2(?: 0)?)?"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl(?:v| v| version | )?2(?: 1)?(?: or later| only)?"),
    ("lgpl-3.0", "lgpl", "(?:gnu )?lgpl(?:v| v| version | )?3(?: 0)?(?: or later| only)?"),
    ("lppl", "latex", f"latex project public license(?: {V}1(?: [0-3][abc]?)?)?"),
    ("mit", "mit li", "(?:the )?(?:x11 )?mit licen[cs]e"),
    ("mit", "mit x11", "mit x11 licen[cs]e"),
    ("mit", "expat", "expat licen[cs]e"),
    ("mit-0", "mit no", "mit no attribution(?: license)?"),
    ("mpl", "mozilla", f"mozilla public license(?: {V}[12](?: [01])?)?"),
    ("mpl", "mpl", f"mpl {V}[12](?: [01])?"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ms-rl", "microsoft", "microsoft reciprocal license"),
    ("mulan", "mulan", f"mulan (?:psl|permissive software license)(?: {V}[12])?"),
    ("ncsa", "ncsa", "ncsa open source license"),
    ("odbl", "open database", f"open database license(?: {V}1(?: 0)?)?"),
    ("odc-by", "open data commons", f"open data commons attribution license(?: {V}1(?: 0)?)?"),
    ("ofl", "open font", f"(?:sil )?open font license(?: {V}1(?: [01])?)?"),
    ("ogl", "open government", f"open government licen[cs]e(?: {V}[123](?: 0)?)?"),
    ("openrail", "openrail", "(?:bigscience |creativeml )?openrail(?: m)?(?: license)?"),
    ("openssl", "openssl", "openssl license"),
    ("osl", "open software", f"open software license(?: {V}[123](?: [01])?)?"),
    ("pddl", "public domain dedication", "(?:open data commons )?public domain dedication and licen[cs]e"),
    ("php", "php", f"php license(?: {V}3(?: 01?)?)?"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("psf", "psf", "psf license(?: 2(?: 0)?)?"),
    ("qpl", "q public", f"q public license(?: {V}1(?: 0)?)?"),
    ("ruby", "ruby", "ruby license"),
    ("sleepycat", "sleepycat", "sleepycat license"),
    ("sspl", "server side", f"server side public license(?: {V}1)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("upl", "universal permissive", f"universal permissive license(?: {V}1(?: 0)?)?"),
    ("vim", "vim", "vim license"),
    ("w3c", "w3c", "w3c (?:software|document)(?: notice and)? license"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", "x11 license"),
    ("zlib", "zlib", "(?:zlib|zlib libpng) license"),
    ("zpl", "zope", f"zope public license(?: {V}[12](?: [01])?)?"),
]

# Mentions that name no license in full, and reservations of rights.
MENTIONS = [
    ("apache", "apache", "apache licen[cs]ed?"),
    ("bsd", "bsd", "bsd (?:style )?licen[cs]ed?"),
    ("creative-commons", "creative commons", "creative commons(?: licen[cs]ed?)?"),
    ("gpl", "gpl", "(?:gnu )?gpl(?: licen[cs]ed?)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?: licen[cs]ed?)?"),
    ("mit", "mit style", "mit style licen[cs]ed?"),
    ("open-source", "open source", "(?:released|available|distributed|licensed) (?:as|under an) open source(?: license)?"),
    ("public-domain", "public domain", "(?:released (?:in)?to|placed in|dedicated to|in) the public domain"),
    ("copyright", "copyright", "copyright (?:c |notice )?(?:19|20)[0-9]{2}(?: (?:19|20)[0-9]{2})*"),
    ("proprietary", "proprietary", "(?:proprietary and confidential|confidential and proprietary|proprietary license)"),
    ("no-reuse", "reproduced", "(?:may|must) not be (?:copied|reproduced)(?: \\S+){0,12}? without (?:the )?(?:prior |express )*(?:written )?permission"),
    ("no-reuse", "prohibited", "(?:unauthori[sz]ed )?(?:reproduction|copying|redistribution)(?: or \\S+)? (?:\\S+ ){0,6}?(?:is|are) (?:strictly )?prohibited"),
    ("non-commercial", "non commercial", "(?:for )?non commercial use only"),
    ("non-commercial", "noncommercial", "(?:for )?noncommercial use only"),
    ("commercial", "commercial license", "(?:under|requires) a commercial license"),
    ("trial", "evaluation", "for evaluation (?:purposes|use) only"),
    ("eula", "end user", "end user licen[cs]e agreement"),
]

# Creative Commons licenses: the conditions that each adds to attribution, by short code.
CONDITIONS = {"nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s(?: works)?"}
COMBINED = ("", "nc", "sa", "nd", "nc sa", "nc nd")
CC_VERSION = "(?: (?:version )?[1-4](?: [05])?)?(?: (?:international|unported|generic))?(?: licen[cs]e)?"

# Identifiers of the package-data standard, in words, by label.
IDENTIFIERS = {
    "agpl": "agpl 3 0", "apache-1.1": "apache 1 1", "apache-2.0": "apache 2 0", "artistic": "artistic [12] 0", "boost": "bsl 1 0",
    "bsd-2-clause": "bsd 2 clause", "bsd-3-clause": "bsd 3 clause", "bsd-4-clause": "bsd 4 clause", "0bsd": "0bsd",
    "busl": "busl 1 1", "cc0": "cc0 1 0", "cddl": "cddl 1 [01]", "cpl": "cpl 1 0", "epl": "epl [12] 0", "eupl": "eupl 1 [0-2]",
    "gfdl": "gfdl 1 [1-3]", "gpl-1.0": "gpl 1 0", "gpl-2.0": "gpl 2 0", "gpl-3.0": "gpl 3 0", "isc": "isc", "lgpl": "lgpl 2 0",
    "lgpl-2.1": "lgpl 2 1", "lgpl-3.0": "lgpl 3 0", "lppl": "lppl 1 [0-3][abc]?", "mit": "mit", "mit-0": "mit 0", "mpl": "mpl [12] [01]",
    "ms-pl": "ms pl", "ms-rl": "ms rl", "ncsa": "ncsa", "odbl": "odbl 1 0", "odc-by": "odc by 1 0", "ofl": "ofl 1 [01]",
    "openssl": "openssl", "osl": "osl [123] [01]", "pddl": "pddl 1 0", "php": "php 3 01?", "postgresql": "postgresql", "psf": "psf 2 0",
    "ruby": "ruby", "sspl": "sspl 1 0", "unlicense": "unlicense", "upl": "upl 1 0", "vim": "vim", "w3c": "w3c", "wtfpl": "wtfpl",
    "x11": "x11", "zlib": "zlib", "zpl": "zpl 2 [01]",
}


def _creative_commons() -> list[tuple[str, int, str, str]]:
    rules = []
    for codes in COMBINED:
        label = "-".join(["cc", "by", *codes.split()])
        short = " ".join(["by", *codes.split()])
        full = " ".join(["attribution", *(CONDITIONS[code] for code in codes.split())])
        rules += [(label, NAME, "cc by", f"cc {short}{CC_VERSION}"),
                  (label, NAME, "creative commons", f"creative commons {short}{CC_VERSION}"),
                  (label, NAME, "creative commons", f"creative commons {full}{CC_VERSION}"),
                  (label, WORDING, "creativecommons", f"creativecommons org licenses {short}(?: [1-4] [05])?")]
    return rules


def all_rules() -> list[tuple[str, int, str, str]]:
    """Every rule as (label, level, keyword, pattern), in order of precedence at equal places."""
    licensed = [(label, WORDING, key, f"(?:is |are )?licensed under (?:the )?(?:terms of (?:the )?)?{pattern}")
                for label, key, pattern in NAMES]
    named = [(label, WORDING, f"identifier {words.split()[0]}", f"spdx license identifier {words}(?: or later| only)?")
             for label, words in IDENTIFIERS.items()]
    return (named + [(label, WORDING, key, pattern) for label, key, pattern in WORDINGS] + licensed + _creative_commons()
            + [(label, NAME, key, pattern) for label, key, pattern in NAMES]
            + [(label, MENTION, key, pattern) for label, key, pattern in MENTIONS])
