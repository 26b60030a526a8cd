"""Text templates used for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text and the label assigned to its matches. Matching ignores case and punctuation.

    A span matches if it contains at least a `min_similarity` fraction of the words in order, including every word in
    `required`. The required words distinguish this license from others that share the same boilerplate.
    """

    label: str
    text: str
    required: str = ""
    min_similarity: float = 0.8

    @property
    def exact(self) -> bool:
        return self.min_similarity == 1


# License names, matched as exact phrases anywhere in the text.
NAMES = (
    Template("mit", "MIT License", min_similarity=1),
    Template("apache", "Apache License", min_similarity=1),
    Template("gpl", "General Public License", min_similarity=1),
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
    "Free Software Foundation"
)
_COMMONS_NOTICE = (
    "This work is licensed under a Creative Commons {} 4.0 International License"
)

# Grant clauses of common public licenses, and the standard notices recommended by their publishers.
NOTICES = (
    Template("mit", "Released under the MIT License", "MIT"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
    ),
    Template("apache", "Licensed under the Apache License, Version 2.0", "Apache"),
    Template(
        "gpl",
        "This work is licensed under the GNU General Public License, version 3",
        "General Public",
    ),
    Template("gpl", _GNU_NOTICE.format("General Public License"), "General Public"),
    Template("lgpl", _GNU_NOTICE.format("Lesser General Public License"), "Lesser"),
    Template("agpl", _GNU_NOTICE.format("Affero General Public License"), "Affero"),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc0", "CC0 1.0 Universal Public Domain Dedication", "CC0"),
    Template("cc-by", "Licensed under CC BY 4.0", "CC BY", min_similarity=0.9),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", "CC BY SA"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", "CC BY NC"),
    Template("cc-by-nd", "Licensed under CC BY-ND 4.0", "CC BY ND"),
    Template("cc-by", _COMMONS_NOTICE.format("Attribution"), "Attribution"),
    Template(
        "cc-by-sa", _COMMONS_NOTICE.format("Attribution-ShareAlike"), "ShareAlike"
    ),
    Template(
        "cc-by-nc", _COMMONS_NOTICE.format("Attribution-NonCommercial"), "NonCommercial"
    ),
    Template(
        "cc-by-nd", _COMMONS_NOTICE.format("Attribution-NoDerivatives"), "NoDerivatives"
    ),
    Template("all-rights-reserved", "All rights reserved"),
)
