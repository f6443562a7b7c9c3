"""Licence notice phrases and sentence templates used for licence detection."""

import re

_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Common names, SPDX tags and distinctive notice or licence-text sentences, by licence family.
NOTICES = {
    "agpl": (
        "GNU Affero General Public License",
        "under the AGPL",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "apache": (
        "Apache License, Version 2.0",
        "under the Apache License",
        "Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "governed by a BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "cc-by": (
        *(f"CC BY {version}" for version in _CC_VERSIONS),
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-nc": (
        "CC BY-NC",
        *(f"CC BY-NC {version}" for version in _CC_VERSIONS),
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "cc-by-nd": (
        "CC BY-ND",
        *(f"CC BY-ND {version}" for version in _CC_VERSIONS),
        "Creative Commons Attribution-NoDerivs",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "cc-by-sa": (
        "CC BY-SA",
        *(f"CC BY-SA {version}" for version in _CC_VERSIONS),
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "gpl": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU General Public License as published by the Free Software Foundation",
        "under the GPL",
        "under the GNU GPL",
        "under the GPLv3",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "isc": (
        "ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Lesser General Public License as published by the Free Software Foundation",
        "under the LGPL",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "mit": (
        "MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "mpl": (
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "proprietary": (
        "All rights reserved",
        "Tous droits réservés",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "No part of this publication may be reproduced without prior written permission",
    ),
    "public-domain": (
        "CC0 1.0",
        "dedicated to the public domain",
        "into the public domain",
        "This work is in the public domain",
        "This is free and unencumbered software released into the public domain",
    ),
}

# Short names by licence family. These only count as a licence statement when combined with a cue pattern.
SHORT_NAMES = {
    "agpl": ("AGPL", "AGPLv3", "AGPL-3.0", "GNU AGPL", "Affero GPL"),
    "apache": ("Apache", "Apache 2", "Apache-2.0", "Apache Software"),
    "bsd": (
        "BSD",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "3-clause BSD",
        "2-clause BSD",
        "new BSD",
        "simplified BSD",
    ),
    "cc-by": ("CC BY",),
    "cc-by-nc": ("CC BY-NC", "CC BY-NC-SA", "CC BY-NC-ND"),
    "cc-by-nd": ("CC BY-ND",),
    "cc-by-sa": ("CC BY-SA",),
    "gpl": (
        "GPL",
        "GPLv2",
        "GPLv3",
        "GPL v2",
        "GPL v3",
        "GPL-2.0",
        "GPL-3.0",
        "GNU GPL",
    ),
    "isc": ("ISC",),
    "lgpl": (
        "LGPL",
        "LGPLv2",
        "LGPLv3",
        "LGPL-2.1",
        "LGPL-3.0",
        "GNU LGPL",
        "Lesser GPL",
    ),
    "mit": ("MIT", "Expat", "MIT-style"),
    "mpl": ("MPL", "MPL-2.0", "MPLv2"),
    "public-domain": ("CC0", "Unlicense"),
}
CUE_PATTERNS = (
    "License: {}",
    "{} license",
    "{} licensed",
    "under {}",
    "under the {}",
    "terms of the {}",
    "SPDX-License-Identifier: {}",
)

NOTICE_VARIANTS = {
    family: tuple(
        dict.fromkeys(
            [
                *notices,
                *(
                    cue.format(name)
                    for name in SHORT_NAMES.get(family, ())
                    for cue in CUE_PATTERNS
                ),
            ]
        )
    )
    for family, notices in NOTICES.items()
}

# Sentence templates that wrap a notice without indicating its licence family.
_PLAIN_SENTENCE_TEMPLATES = (
    "{}",
    "Licensed under {}.",
    "This work is licensed under the {}.",
    "Released under the {}.",
    "This file is released under the {}.",
    "Distributed under the terms of the {}, see the LICENSE file for details.",
    "Copyright (c) 2020 The Authors. {}.",
    "Content is available under a {} unless otherwise noted.",
    "The code is covered by the {} and is provided as is, without warranty of any kind.",
    "Licensed under the {}; you may not use this file except in compliance with the License.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
    "You should have received a copy of the {} along with this program. If not, see the project's site.",
    "It is published under the {}, or (at your option) any later version.",
)

# Templates that negate a licence statement. The brackets hold the [negated|affirmative] alternatives.
_NEGATION_TEMPLATES = (
    "This work [is not|is] licensed under the {}.",
    "It [was not|was] released under the {}.",
    "The file [is not|is] released under the {}.",
    "The code [is not|is] covered by the {}.",
    "The images [are not|are] available under a {}.",
    "This version [is no longer|is] distributed under the {}.",
    "The program [is not|is] distributed under the terms of the {}.",
    "It [has never|has] been published under the {}.",
    "The {} [does not|does] apply to these files.",
    "This library [isn't|is] licensed under {}.",
    "These parts [are not|are] under the {}.",
    "We [do not|do] use the {}.",
    "The data [is not|is] subject to the {}.",
)
DENIALS, _AFFIRMED = (
    [re.sub(r"\[(.*)\|(.*)]", backref, template) for template in _NEGATION_TEMPLATES]
    for backref in (r"\1", r"\2")
)
SENTENCE_TEMPLATES = (*_PLAIN_SENTENCE_TEMPLATES, *_AFFIRMED)

# Sentences that share vocabulary with the notices but do not state a known licence.
HARD_NEGATIVES = (
    "She studied at MIT and got her pilot license there.",
    "Er kam mit einer neuen Version.",
    "The Apache web server was updated to version 2.0.",
    "The general public may apply for a fishing license.",
    "All seats are reserved, and the rights of all passengers are protected.",
    "The House of Commons praised the creative work of the foundation.",
    "This software was released under pressure and is free of charge.",
    "The engine grew from 50 cc by 4.0 percent.",
    "The domain is open to the public.",
    "A gnu grazed under the trees.",
    "Mozilla published the source code of a BSD port.",
    "Permission is granted to any person who has a written invitation.",
    "The restaurant is licensed under the terms of the local act.",
    "This work is licensed under the Example Community License, version 3.",
    "See the LICENSE file for details.",
    "SPDX-License-Identifier: NOASSERTION",
    "The site runs under Apache on a small server.",
    "He did his research under MIT professors.",
)
