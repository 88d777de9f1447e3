"""Notice templates used by the license scanner."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice of at least two words. If ``verbatim``, it matches only when its words appear consecutively."""

    label: str
    text: str
    verbatim: bool = False


# Phrases that identify a license family.
PHRASES = (
    Template("cc-by", "cc by", verbatim=True),
    Template("gpl", "general public license", verbatim=True),
    Template("reserved", "all rights reserved", verbatim=True),
)

# Names of common licenses and distinctive sentences from their standard notices.
NOTICES = (
    Template("agpl", "Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2"),
    Template(
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ),
    Template("bsd", "BSD License"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    Template("gpl-2.0", "General Public License, version 2"),
    Template("gpl-2.0", "SPDX-License-Identifier: GPL-2"),
    Template("gpl-3.0", "General Public License, version 3"),
    Template("gpl-3.0", "SPDX-License-Identifier: GPL-3"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    Template("lgpl", "Lesser General Public License"),
    Template("mit", "the MIT License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template("mpl", "Mozilla Public License"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
