"""Signature rules for license mentions, over lower-case words parted by single spaces."""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """``pattern`` is tried only where ``keyword`` occurs; higher ``priority`` wins equal places.

    Texts that no rule's ``sign`` matches are not searched at all; without a sign the keyword counts.
    """

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float
    sign: str = ""


#: Places of these phrases are always reported.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Label, keyword, names in running text, names in SPDX tags.
LICENSES = [
    ("gpl", "gnu", r"gnu general public licen[cs]e", r"gpl( \d)*( only| or later)?"),
    ("lgpl", "lesser", r"gnu lesser general public licen[cs]e", r"lgpl( \d)*( only| or later)?"),
    ("agpl", "affero", r"gnu affero general public licen[cs]e", r"agpl( \d)*( only| or later)?"),
    ("gfdl", "documentation", r"gnu free documentation licen[cs]e", r"gfdl( \d)*( only| or later)?"),
    ("apache", "apache", r"apache (software )?licen[cs]e", r"apache( \d)*"),
    ("mit", "mit", r"mit (x11 )?licen[cs]e", r"mit( 0)?"),
    ("bsd", "bsd", r"((simplified|revised|modified|new|original) )?bsd( [0234] clause)? licen[cs]e", r"(0)?bsd( \d clause)?"),
    ("isc", "isc", r"isc licen[cs]e", r"isc"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", r"mpl( \d)*"),
    ("epl", "eclipse", r"eclipse public licen[cs]e", r"epl( \d)*"),
    ("cddl", "development", r"common development and distribution licen[cs]e", r"cddl( \d)*"),
    ("cpl", "common", r"common public licen[cs]e", r"cpl( \d)*"),
    ("eupl", "european", r"european union public licen[cs]e", r"eupl( \d)*"),
    ("artistic", "artistic", r"artistic licen[cs]e", r"artistic( \d)*"),
    ("zlib", "zlib", r"zlib( libpng)? licen[cs]e", r"zlib"),
    ("boost", "boost", r"boost software licen[cs]e", r"bsl( \d)*"),
    ("python", "python", r"python (software foundation )?licen[cs]e", r"(psf|python)( \d)*"),
    ("php", "php", r"php licen[cs]e", r"php( \d)*"),
    ("ruby", "ruby", r"ruby licen[cs]e", r"ruby"),
    ("openssl", "openssl", r"openssl licen[cs]e", r"openssl"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", r"postgresql"),
    ("unlicense", "unlicense", r"the unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl", r"wtfpl"),
    ("ofl", "font", r"(sil )?open font licen[cs]e", r"ofl( \d)*"),
    ("odbl", "database", r"open (data commons open )?database licen[cs]e", r"odbl( \d)*"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e", r"ms pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e", r"ms rl"),
    ("osl", "open", r"open software licen[cs]e", r"osl( \d)*"),
    ("afl", "academic", r"academic free licen[cs]e", r"afl( \d)*"),
    ("upl", "universal", r"universal permissive licen[cs]e", r"upl( \d)*"),
    ("ncsa", "ncsa", r"(university of illinois )?ncsa( open source)? licen[cs]e", r"ncsa"),
    ("bsl", "business", r"business source licen[cs]e", r"busl( \d)*"),
    ("sspl", "server", r"server side public licen[cs]e", r"sspl( \d)*"),
    ("elastic", "elastic", r"elastic licen[cs]e", r"elastic( \d)*"),
    ("vim", "vim", r"vim licen[cs]e", r"vim"),
    ("cc0", "cc0", r"cc0", r"cc0( \d)*"),
    ("cc-by", "cc by", r"cc by", r"cc by( \d)*"),
    ("cc-by-sa", "cc by", r"cc by sa", r"cc by sa( \d)*"),
    ("cc-by-nd", "cc by", r"cc by nd", r"cc by nd( \d)*"),
    ("cc-by-nc", "cc by", r"cc by nc", r"cc by nc( \d)*"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa", r"cc by nc sa( \d)*"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd", r"cc by nc nd( \d)*"),
    ("cc-by", "creative", r"creative commons attribution", r"cc by international"),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike", r"cc by sa international"),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial", r"cc by nc international"),
    ("cc-by-nd", "creative", r"creative commons attribution no ?deriv(s|atives)", r"cc by nd international"),
    ("cc0", "creative", r"creative commons zero", r"cc0 universal"),
    ("proprietary", "proprietary", r"proprietary licen[cs]e", r"licenseref proprietary"),
    ("commercial", "commercial", r"commercial licen[cs]e", r"licenseref commercial"),
]

#: Label, keyword and further names in running text.
OTHER_NAMES = [
    ("gpl", "gpl", r"gnu gpl"),
    ("lgpl", "library", r"gnu library general public licen[cs]e"),
    ("mit", "expat", r"expat licen[cs]e"),
]

#: Sentences by which license texts and file headers are known, whether or not they name the license:
#: label, keyword, sentence, and what the raw text contains if the word license is not in it.
TEXTS = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "hereby granted"),
    ("ncsa", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software", "hereby granted"),
    ("boost", "hereby", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation", "hereby granted"),
    ("isc", "hereby", r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted", "hereby granted"),
    ("postgresql", "hereby", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted", "hereby granted"),
    ("upl", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software associated documentation and or data", "hereby granted"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use"),
    ("bsd", "endorse", r"nor the names of its contributors may be used to endorse or promote products derived from this software", "endorse or promote"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such and must not be misrepresented as being the original software", "altered source versions"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain", "unencumbered software"),
    ("gpl", "redistribute", r"redistribute it and or modify it under the terms of the gnu general public licen[cs]e as published by the free software foundation", ""),
    ("lgpl", "redistribute", r"redistribute it and or modify it under the terms of the gnu (lesser|library) general public licen[cs]e as published by the free software foundation", ""),
    ("agpl", "redistribute", r"redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e as published by the free software foundation", ""),
    ("gpl", "freedom", r"the licenses for most software are designed to take away your freedom to share and change it", ""),
    ("gpl", "copyleft", r"the gnu general public license is a free copyleft license for software and other kinds of works", ""),
    ("agpl", "copyleft", r"the gnu affero general public license is a free copyleft license for software and other kinds of works", ""),
    ("lgpl", "incorporates", r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3", ""),
    ("gfdl", "document", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license", ""),
    ("apache", "compliance", r"licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", ""),
    ("apache", "contributor", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license", ""),
    ("mpl", "form", r"this source code form is subject to the terms of the mozilla public license", ""),
    ("mpl", "contents", r"the contents of this file are subject to the mozilla public license", ""),
    ("cddl", "contents", r"the contents of this file are subject to the terms of the common development and distribution license", ""),
    ("epl", "accompanying", r"this program and the accompanying materials are made available under the terms of the eclipse public license", ""),
    ("wtfpl", "changing", r"changing it is allowed as long as the name is changed", "as long as the name"),
    ("cc0", "waiving", r"dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law", "public domain"),
    ("cc-by", "creative", r"this work is licensed under a creative commons attribution \d 0 (international|unported) license", ""),
    ("cc-by-sa", "creative", r"this work is licensed under a creative commons attribution share ?alike \d 0 (international|unported) license", ""),
    ("ofl", "font", r"this font software is licensed under the sil open font license", ""),
    ("php", "php", r"this source file is subject to version \d \d+ of the php license", ""),
    ("openssl", "openssl", r"this product includes software developed by the openssl project for use in the openssl toolkit", "openssl project"),
    ("python", "psf", r"psf hereby grants licensee a nonexclusive royalty free world wide license to reproduce analyze test", ""),
    ("bsl", "licensor", r"the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work", "licensor"),
    ("sspl", "service", r"if you make the functionality of the program or a modified version available to third parties as a service", "third parties as a service"),
    ("elastic", "licensor", r"the licensor grants you a non exclusive royalty free worldwide non sublicensable non transferable license", ""),
    ("proprietary", "confidential", r"this software is the confidential and proprietary information of", "confidential and proprietary"),
    ("proprietary", "unauthorized", r"unauthorized copying of this file via any medium is strictly prohibited", "unauthorized copying"),
]

#: How a license is mentioned; ``{}`` stands for its name.  Pattern, priority, confidence.
MENTIONS = [
    (r"({})", 1, 0.6),
    (r"({}) (version |v)?\d+( \d+)?( or later| only| international| universal)?", 2, 0.8),
    (r"(re)?(licensed|distributed|released|available|published|covered) (under|by) (the )?(terms of )?(the )?({})( (version |v)?\d+( \d+)?)?", 3, 0.95),
    (r"subject to (the )?(terms of )?(the )?({})( (version |v)?\d+( \d+)?)?", 3, 0.9),
]


def text_sign(name: str, keyword: str) -> str:
    """What every text with ``name`` contains: the word license, which most names share, or else the keyword."""
    return "licen[cs]e" if name.endswith(("licen[cs]e", "license")) else keyword


def signature_rules() -> list[Rule]:
    """Every license in every form of mention, its SPDX tag, and known sentences of its text."""
    names = [row[:3] for row in LICENSES] + OTHER_NAMES
    named = [Rule(label, key, form.format(name), rank, sure, text_sign(name, key)) for label, key, name in names for form, rank, sure in MENTIONS]
    tagged = [Rule(label, "spdx", f"spdx licen[cs]e identifier {tag}", 4, 1.0) for label, _, _, tag in LICENSES]
    texts = [Rule(label, key, sentence, 6, 1.0, sign or "licen[cs]e") for label, key, sentence, sign in TEXTS]
    return named + tagged + texts
