"""Licence names and standard notice templates used by the licence scan."""

import re
import string
from dataclasses import dataclass

# After lower-casing A-Z, a word is a run of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that identify a licence family anywhere in a text.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def tokenize_words(text: str) -> list[str]:
    """Split a notice or phrase into words using the same rules as for documents."""
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(WORD_PATTERN, text.translate(lowercase_table))


@dataclass(frozen=True)
class Notice:
    """A notice template for ``label``. Key phrases, marked with braces, must match word for word."""

    label: str
    template: str

    @property
    def words(self) -> list[str]:
        """All words of the template."""
        return tokenize_words(self.template)

    @property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """The word offset and the words of each key phrase."""
        return [
            (
                len(tokenize_words(self.template[: phrase.start()])),
                tokenize_words(phrase[0]),
            )
            for phrase in re.finditer(r"\{[^}]+\}", self.template)
        ]


_GNU_GRANT = (
    "free software: you can redistribute it and/or modify it under the terms of the {%s} "
    "as published by the Free Software Foundation, either {version %s} of the License"
)
_BSD_GRANT = (
    "Redistribution and use in {source and binary forms}, with or without modification, "
    "are permitted provided that the following conditions are met"
)

# Creative Commons licence abbreviations mapped to their full names.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Each licence's recommended notice or opening text.
NOTICES = (
    Notice("apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    Notice("mit", "Released under the {MIT License}"),
    Notice(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "{without restriction}",
    ),
    Notice("gpl-2.0", "licensed under the {GNU General Public License}, {version 2}"),
    Notice("gpl-3.0", "licensed under the {GNU General Public License}, {version 3}"),
    Notice("gpl-2.0", _GNU_GRANT % ("GNU General Public License", "2")),
    Notice("gpl-3.0", _GNU_GRANT % ("GNU General Public License", "3")),
    Notice("lgpl-2.1", _GNU_GRANT % ("GNU Lesser General Public License", "2.1")),
    Notice("lgpl-3.0", _GNU_GRANT % ("GNU Lesser General Public License", "3")),
    Notice("agpl-3.0", _GNU_GRANT % ("GNU Affero General Public License", "3")),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    Notice(
        "epl-2.0",
        "made available under the terms of the {Eclipse Public License} {2.0}",
    ),
    Notice("bsl-1.0", "Distributed under the {Boost Software License}, Version 1.0"),
    Notice("bsd", _BSD_GRANT),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    Notice(
        "unlicense",
        "This is {free and unencumbered software} released into the public domain",
    ),
    Notice("cc0-1.0", "{CC0 1.0} Universal"),
    *(
        Notice(f"cc-{variant.lower()}-4.0", f"Licensed under {{CC {variant} 4.0}}")
        for variant in _CREATIVE_COMMONS_VARIANTS
    ),
    *(
        Notice(
            f"cc-{variant.lower()}-4.0",
            f"Creative Commons {{{name} 4.0}} International License",
        )
        for variant, name in _CREATIVE_COMMONS_VARIANTS.items()
    ),
    Notice("all-rights-reserved", "{All rights reserved}"),
)
