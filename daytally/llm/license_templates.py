"""Templates for the license scanner: short phrases and standard license notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text to search for and the license ``label`` assigned to its matches.

    ``min_similarity`` is the fraction of words that must match; 1 requires the exact phrase.
    """

    name: str
    label: str
    text: str
    min_similarity: float = 1.0


BASE_PHRASES = (
    Template("mit phrase", "mit", "under the MIT license"),
    Template("apache phrase", "apache-2", "Apache License, Version 2"),
    Template("cc-by-nc phrase", "cc-by-nc", "CC BY-NC"),
)

FURTHER_PHRASES = (
    Template("cc-by-sa phrase", "cc-by-sa", "CC BY-SA"),
    Template("cc-by-nd phrase", "cc-by-nd", "CC BY-ND"),
    Template("cc-by phrase", "cc-by", "CC BY 4.0"),
    Template("cc-by-nc name", "cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-sa name", "cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0 phrase", "cc0", "CC0 1.0 Universal"),
    Template("gpl-2 phrase", "gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3 phrase", "gpl-3", "GNU General Public License, version 3"),
    Template("lgpl phrase", "lgpl", "GNU Lesser General Public License"),
    Template("agpl phrase", "agpl", "GNU Affero General Public License"),
    Template("rights phrase", "all-rights-reserved", "All rights reserved"),
)

NOTICE_SIMILARITY = 0.8

NOTICES = (
    Template(
        "mit notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so",
        NOTICE_SIMILARITY,
    ),
    Template(
        "apache notice",
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
        NOTICE_SIMILARITY,
    ),
    Template(
        "gpl notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        NOTICE_SIMILARITY,
    ),
    Template(
        "bsd notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        NOTICE_SIMILARITY,
    ),
    Template(
        "isc notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        NOTICE_SIMILARITY,
    ),
    Template(
        "mpl notice",
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        NOTICE_SIMILARITY,
    ),
    Template(
        "unlicense notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        NOTICE_SIMILARITY,
    ),
)

TEMPLATES = BASE_PHRASES + FURTHER_PHRASES + NOTICES
