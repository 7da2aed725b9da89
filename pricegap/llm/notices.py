"""Notice templates for detecting common licenses: titles, opening sentences, file headers and SPDX tags."""

import re
import string
from typing import NamedTuple

# Matches runs of digits, a-z and non-ASCII characters. Apply after lowercasing A-Z.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Notice(NamedTuple):
    """A template that identifies a license. Key phrases are enclosed in braces; other words only raise the score."""

    label: str
    wording: str

    def words(self) -> list[str]:
        return _tokenize(self.wording)

    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """Return the word offset and the words of each key phrase."""
        matches = re.finditer("{(.*?)}", self.wording)
        return [
            (len(_tokenize(self.wording[: match.start()])), _tokenize(match[1]))
            for match in matches
        ]


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_LOWERCASE_TABLE))


# The shortest typical references to three common licenses.
BASE_NOTICES = (
    Notice("mit", "{under the MIT license}"),
    Notice("apache-2", "{Apache License, Version 2}"),
    Notice("cc-by-nc", "{CC BY-NC}"),
)

# SPDX identifier prefix for each label.
_SPDX_TAGS = {
    "agpl-3": "AGPL-3.0",
    "apache-2": "Apache-2.0",
    "artistic": "Artistic",
    "bsd": "BSD",
    "bsl-1": "BSL-1.0",
    "epl": "EPL",
    "gfdl": "GFDL",
    "gpl-1": "GPL-1.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "isc": "ISC",
    "lgpl-2": "LGPL-2.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "mit": "MIT",
    "mpl-1.1": "MPL-1.1",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
    "zlib": "Zlib",
}

# GNU licenses as (label, name, version, release date).
_GNU_LICENSES = (
    ("agpl-3", "Affero General Public License", "3", "19 November 2007"),
    ("gfdl", "Free Documentation License", "1.2", "November 2002"),
    ("gfdl", "Free Documentation License", "1.3", "3 November 2008"),
    ("gpl-1", "General Public License", "1", "February 1989"),
    ("gpl-2", "General Public License", "2", "June 1991"),
    ("gpl-3", "General Public License", "3", "29 June 2007"),
    ("lgpl-2", "Library General Public License", "2", "June 1991"),
    ("lgpl-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("lgpl-3", "Lesser General Public License", "3", "29 June 2007"),
)

# Templates for each GNU license's title, file header and short reference.
_GNU_TEMPLATES = (
    "{GNU $name Version $version}, {$date} Copyright (C) Free Software Foundation, Inc.",
    "you can redistribute it and/or modify it {under the terms} of the {GNU $name} as published by the"
    " {Free Software Foundation}; either {version $version} of the License, or (at your option) any later version",
    "licensed {under} the {GNU $name}, {version $version}",
)

# Creative Commons license names by code.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-sa": "Attribution-ShareAlike",
}

# Titles and boilerplate sentences of the remaining licenses.
_OTHER_NOTICES = (
    Notice("all-rights-reserved", "{all rights reserved}"),
    Notice(
        "apache-2",
        "Licensed under the {Apache License}, Version {2.0} (the License); you may not use this file except in"
        " compliance with the License",
    ),
    Notice(
        "artistic",
        "The {Artistic License} Preamble. The intent of this document is to state the conditions under which a"
        " {Package may be copied}",
    ),
    Notice(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} provided"
        " that the following conditions are met",
    ),
    Notice("bsl-1", "Distributed under the {Boost Software License}, Version {1.0}"),
    Notice("cc0", "{CC0 1.0} Universal Public Domain Dedication"),
    Notice("epl", "made available {under the terms} of the {Eclipse Public License}"),
    Notice(
        "gpl",
        "under the terms of the {GNU General Public License as published} by the {Free Software Foundation}",
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or {distribute this software for any purpose} with or without fee"
        " {is hereby granted}, provided that the above copyright notice and this permission notice appear",
    ),
    Notice("lgpl", "{under} the terms of the {GNU Lesser General Public License}"),
    Notice(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person {obtaining a copy of this software} and"
        " associated documentation files (the Software), to deal in the Software without restriction",
    ),
    Notice("mit", "released {under} the terms of the {MIT license}"),
    Notice("mit", "The {MIT License} {Copyright} (c)"),
    Notice(
        "mpl-1.1",
        "subject to the {Mozilla Public License} Version {1.1} (the License); you may not use this file except in"
        " compliance with the License",
    ),
    Notice(
        "mpl-2",
        "subject to the terms of the {Mozilla Public License}, v. {2.0}. If a copy of the MPL was not distributed with"
        " this file",
    ),
    Notice(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Notice(
        "zlib",
        "{Permission is granted to anyone to use this software} for any purpose, including commercial applications, and"
        " to {alter it and redistribute it freely}",
    ),
)


def _build_creative_commons_notices(code: str, name: str) -> list[Notice]:
    """Build the notices for one CC license. CC BY is a prefix of the others, so its key phrases include the version."""
    suffixes = (
        [f" {version}}}" for version in ("2.0", "3.0", "4.0")]
        if code == "by"
        else ["} 4.0"]
    )
    titles = (f"CC {code}", f"Creative Commons {name}")
    return [
        Notice(f"cc-{code}", f"licensed under {{{title}{suffix}")
        for title in titles
        for suffix in suffixes
    ]


NOTICES = (
    *BASE_NOTICES,
    *_OTHER_NOTICES,
    *(
        Notice(label, f"{{SPDX-License-Identifier: {tag}}}")
        for label, tag in _SPDX_TAGS.items()
    ),
    *(
        notice
        for code, name in _CREATIVE_COMMONS.items()
        for notice in _build_creative_commons_notices(code, name)
    ),
    *(
        Notice(
            label,
            string.Template(template).substitute(name=name, version=version, date=date),
        )
        for label, name, version, date in _GNU_LICENSES
        for template in _GNU_TEMPLATES
    ),
)
