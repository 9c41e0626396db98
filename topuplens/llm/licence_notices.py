"""Notice templates for detecting common public licences."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A licence notice template. Key phrases are enclosed in brackets and must match word for word."""

    label: str
    template: str


# Short names that are sufficient on their own to identify a licence.
SHORT_NAME_NOTICES = (
    Notice("mit", "[under the MIT license]"),
    Notice("apache-2", "[Apache License, Version 2]"),
    Notice("cc-by-nc", "[CC BY-NC]"),
)

# The licences' published grant sentences, titles and SPDX tags.
NOTICES = (
    *SHORT_NAME_NOTICES,
    Notice(
        "mit",
        """[Permission is hereby granted, free of charge], to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to [deal in the Software without restriction]""",
    ),
    Notice("mit", "[SPDX-License-Identifier: MIT]"),
    Notice("apache-2", "[apache.org/licenses/LICENSE-2.0]"),
    Notice("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    Notice(
        "bsd",
        """[Redistribution and use in source and binary forms], with or without modification,
        [are permitted] provided that the following conditions are met""",
    ),
    Notice(
        "isc",
        """[Permission to use, copy, modify], and/or distribute this software for any purpose
        [with or without fee] is hereby granted""",
    ),
    Notice("gpl-2", "under the [GNU General Public License, version 2]"),
    Notice("gpl-3", "under the [GNU General Public License, version 3]"),
    Notice(
        "gpl-2",
        """under the terms of the [GNU General Public License] as published by the Free Software
        Foundation; either [version 2] of the License""",
    ),
    Notice(
        "gpl-3",
        """under the terms of the [GNU General Public License] as published by the Free Software
        Foundation, either [version 3] of the License""",
    ),
    Notice("lgpl", "[GNU Lesser General Public License]"),
    Notice("agpl", "[GNU Affero General Public License]"),
    Notice("mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    Notice("mpl-2", "[Mozilla Public License Version 2.0]"),
    Notice(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Notice("cc0", "[CC0 1.0]"),
    Notice("cc-by", "[CC BY 4.0]"),
    Notice("cc-by", "[Creative Commons Attribution 4.0]"),
    Notice("cc-by-sa", "[CC BY-SA]"),
    Notice("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Notice("cc-by-nd", "[CC BY-ND]"),
    Notice("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Notice("all-rights-reserved", "[All rights reserved]"),
)
