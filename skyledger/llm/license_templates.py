"""Notice templates for license detection."""

import re
from dataclasses import dataclass

# A word is a run of lowercase ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


@dataclass(frozen=True)
class Template:
    """A notice that identifies the license ``label``. Required key phrases are enclosed in square brackets."""

    label: str
    notice: str

    def __post_init__(self) -> None:
        if not self.key_phrases or not all(self.key_phrases):
            raise ValueError(f"a template of {self.label} needs key phrases with words")

    @property
    def words(self) -> list[str]:
        return split_words(self.notice)

    @property
    def key_phrases(self) -> list[list[str]]:
        return [
            split_words(phrase)
            for phrase in re.findall(r"\[(.*?)\]", self.notice, re.DOTALL)
        ]

    @property
    def words_before_key(self) -> int:
        return len(split_words(self.notice.partition("[")[0]))


def _build_gnu_templates(label: str, name: str, version: str) -> tuple[Template, ...]:
    return (
        Template(label, f"[{name}, version {version}]"),
        Template(label, f"[{name} v{version}]"),
        Template(
            label,
            f"you can redistribute it and/or modify it under the terms of the [{name}] as published by the Free "
            f"Software Foundation, either [version {version}] of the License",
        ),
    )


# Common license names and the opening sentences of their standard notices.
TEMPLATES = (
    *_build_gnu_templates("agpl-3", "GNU Affero General Public License", "3"),
    Template("all-rights-reserved", "[All rights reserved]"),
    Template("apache-2", "[Apache License, Version 2]"),
    Template("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    Template("cc-by", "[CC BY 4.0]"),
    Template("cc-by", "[Creative Commons Attribution 4.0]"),
    Template("cc-by-nc", "[CC BY-NC]"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc0", "[CC0 1.0]"),
    *_build_gnu_templates("gpl-2", "GNU General Public License", "2"),
    *_build_gnu_templates("gpl-3", "GNU General Public License", "3"),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    *_build_gnu_templates("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_templates("lgpl-3", "GNU Lesser General Public License", "3"),
    Template("mit", "[under the MIT License]"),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction]',
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]",
    ),
    Template("mpl-2", "[Mozilla Public License Version 2.0]"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
