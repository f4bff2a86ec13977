"""Text templates for detecting common licence notices."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A licence notice variant and the key phrases required for a match."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that map to a label wherever they occur in the text.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# The GNU licences: label, name and version.
_GNU_LICENCES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

# The Creative Commons licences: abbreviation and name.
_CREATIVE_COMMONS_LICENCES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# Short-form notices or opening sentences of other licences.
_OTHER_TEMPLATES = (
    LicenceTemplate(
        "apache-2.0", "under the Apache License, Version 2.0", ("Apache License", "2.0")
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenceTemplate(
        "bsd-3-clause",
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission",
        ("endorse or promote",),
    ),
    LicenceTemplate("cc0-1.0", "CC0 1.0", ("CC0 1.0",)),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenceTemplate("mit", "under the MIT License", ("MIT License",)),
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        ("is hereby granted", "free of charge", "without restriction"),
    ),
    LicenceTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenceTemplate(
        "mpl-2.0",
        "under the Mozilla Public License 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    LicenceTemplate("reserved", "All rights reserved", ("All rights reserved",)),
)


def _generate_notice_templates() -> Iterator[LicenceTemplate]:
    yield from _OTHER_TEMPLATES
    for label, name, version in _GNU_LICENCES:
        key_phrases = (name, f"version {version}")
        yield LicenceTemplate(
            label, f"under the {name}, version {version}", key_phrases
        )
        yield LicenceTemplate(
            label,
            f"you can redistribute it and/or modify it under the terms of the {name} as published"
            f" by the Free Software Foundation, either version {version} of the License",
            key_phrases,
        )
    for abbreviation, name in _CREATIVE_COMMONS_LICENCES:
        for version in ("3.0", "4.0"):
            for text in (
                f"CC {abbreviation} {version}",
                f"Creative Commons {name} {version}",
            ):
                yield LicenceTemplate(
                    f"cc-{abbreviation.lower()}-{version}", text, (text,)
                )


def _generate_spdx_templates() -> Iterator[LicenceTemplate]:
    """Yield an SPDX tag template for each label that is a valid SPDX identifier."""
    for label in sorted(
        {template.label for template in _generate_notice_templates()}
        - {"bsd", "reserved"}
    ):
        tag = f"SPDX-License-Identifier: {label}"
        yield LicenceTemplate(label, tag, (tag,))


TEMPLATES = (*_generate_notice_templates(), *_generate_spdx_templates())
