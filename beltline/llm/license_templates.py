"""Default license notice templates for the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license notice, with its required key phrases enclosed in square brackets."""

    label: str
    notice: str


# Phrases that identify a license regardless of context.
BASE_TEMPLATES = (
    Template("mit", "[under the MIT license]"),
    Template("apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc", "[CC BY-NC]"),
)

# Standard notice and header text of public licenses.
NOTICE_TEMPLATES = (
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and [associated documentation files]",
    ),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    Template("apache-2", "http://www.[apache.org/licenses/LICENSE-2.0]"),
    Template("gpl-2", "licensed under the [GNU General Public License, version 2]"),
    Template("gpl-3", "licensed under the [GNU General Public License, version 3]"),
    Template(
        "gpl-2",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    Template(
        "gpl-3",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    Template("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    Template("agpl-3", "under the terms of the [GNU Affero General Public License]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template("mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("cc-by", "[CC BY 4.0]"),
    Template("cc-by", "[Creative Commons Attribution 4.0] International License"),
    Template("cc-by-sa", "[CC BY-SA] 4.0"),
    Template(
        "cc-by-sa",
        "[Creative Commons Attribution-ShareAlike] 4.0 International License",
    ),
    Template("cc-by-nd", "[CC BY-ND] 4.0"),
    Template(
        "cc-by-nc",
        "[Creative Commons Attribution-NonCommercial] 4.0 International License",
    ),
    Template("all-rights-reserved", "[All rights reserved]"),
)

TEMPLATES = BASE_TEMPLATES + NOTICE_TEMPLATES
