"""Template texts used to train the licence classifier and verify its predictions."""

from itertools import chain

PROPRIETARY = "proprietary"

_GNU_NOTICE = (
    "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU"
    " {} Public License as published by the Free Software Foundation"
)
_CREATIVE_COMMONS_NOTICE = (
    "This work is licensed under a Creative Commons {} 4.0 International License."
)

# Titles, distinctive clauses and standard notices of public licences, by family.
CLAUSES = {
    "apache": (
        "Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/",
        '"License" shall mean the terms and conditions for use, reproduction, and distribution as'
        " defined by Sections 1 through 9 of this document.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "mit": (
        "The MIT License (MIT)",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    "bsd": (
        "Use of this source code is governed by a BSD-style license.",
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer.",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "gpl": (
        "GNU GENERAL PUBLIC LICENSE, Version 2, June 1991",
        "The GNU General Public License is a free, copyleft license for software and other kinds of"
        " works.",
        "You should have received a copy of the GNU General Public License along with this program."
        " If not, see",
        _GNU_NOTICE.format("program", "General"),
    ),
    "lgpl": (
        "GNU LESSER GENERAL PUBLIC LICENSE, Version 3, 29 June 2007",
        "This version of the GNU Lesser General Public License incorporates the terms and"
        " conditions of version 3 of the GNU General Public License",
        "You should have received a copy of the GNU Lesser General Public License along with this"
        " library; if not, write",
        _GNU_NOTICE.format("library", "Library General"),
        _GNU_NOTICE.format("library", "Lesser General"),
    ),
    "agpl": (
        "GNU AFFERO GENERAL PUBLIC LICENSE, Version 3, 19 November 2007",
        "The GNU Affero General Public License is a free, copyleft license for software and other"
        " kinds of works",
        "You should have received a copy of the GNU Affero General Public License along with this"
        " program. If not, see",
        _GNU_NOTICE.format("program", "Affero General"),
    ),
    "gfdl": (
        "GNU Free Documentation License, Version 1.3, 3 November 2008",
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        " the GNU Free Documentation License",
    ),
    "mpl": (
        "Mozilla Public License Version 2.0",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the"
        ' "License"); you may not use this file except in compliance with the License.',
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "artistic": (
        "The intent of this document is to state the conditions under which a Package may be"
        " copied, such that the Copyright Holder maintains some semblance of artistic control",
    ),
    "cc-by": (_CREATIVE_COMMONS_NOTICE.format("Attribution"),),
    "cc-by-sa": (_CREATIVE_COMMONS_NOTICE.format("Attribution-ShareAlike"),),
    "cc-by-nc": (_CREATIVE_COMMONS_NOTICE.format("Attribution-NonCommercial"),),
    "cc-by-nd": (_CREATIVE_COMMONS_NOTICE.format("Attribution-NoDerivatives"),),
    "public-domain": (
        "CC0 1.0 Universal",
        "This work is dedicated to the public domain.",
        "This work is marked with CC0 1.0 Universal.",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives,"
        " abandons, and surrenders all of Affirmer's Copyright and Related Rights",
        "This is free and unencumbered software released into the public domain.",
    ),
    PROPRIETARY: (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Licence names as they appear in prose, by family.
NAMES = {
    "apache": ("the Apache License, Version 2.0", "the Apache 2.0 license"),
    "mit": ("the MIT License",),
    "bsd": ("the BSD 3-Clause License", "the 2-clause BSD license"),
    "gpl": ("the GNU General Public License, version 3", "the GNU GPL", "the GPLv3"),
    "lgpl": (
        "the GNU Lesser General Public License, version 2.1",
        "the GNU LGPL",
        "the LGPLv3",
    ),
    "agpl": (
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL",
        "the AGPLv3",
    ),
    "gfdl": ("the GNU Free Documentation License",),
    "mpl": ("the Mozilla Public License 2.0",),
    "artistic": ("the Artistic License 2.0",),
    "cc-by": ("CC BY 4.0", "the Creative Commons Attribution License"),
    "cc-by-sa": ("CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike License"),
    "cc-by-nc": (
        *("CC BY-NC 4.0", "CC BY-NC-SA 4.0", "CC BY-NC-ND 4.0"),
        "the Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "cc-by-nd": ("CC BY-ND 4.0", "the Creative Commons Attribution-NoDerivs License"),
    "public-domain": ("CC0", "the Unlicense"),
}

# Space-separated SPDX identifiers, by family.
IDENTIFIERS = {
    "apache": "Apache-2.0",
    "mit": "MIT",
    "bsd": "BSD-3-Clause",
    "gpl": "GPL-3.0 GPL-2.0-or-later",
    "lgpl": "LGPL-2.1 LGPL-3.0-or-later",
    "agpl": "AGPL-3.0 AGPL-3.0-or-later",
    "gfdl": "GFDL-1.3",
    "mpl": "MPL-2.0",
    "artistic": "Artistic-2.0",
    "cc-by": "CC-BY-4.0",
    "cc-by-sa": "CC-BY-SA-4.0",
    "cc-by-nc": "CC-BY-NC-4.0 CC-BY-NC-SA-4.0 CC-BY-NC-ND-4.0",
    "cc-by-nd": "CC-BY-ND-4.0",
    "public-domain": "CC0-1.0 Unlicense",
}

# Licences outside the supported families. `OOV_TOKEN` represents any out-of-vocabulary word.
OOV_TOKEN = "unheardof"
_UNKNOWN_LICENCE_NAMES = (
    *(
        "the Eclipse Public License 2.0",
        "the European Union Public License, version 1.2",
    ),
    *(
        "the Boost Software License, Version 1.0",
        "the SIL Open Font License",
        "the ISC License",
    ),
    *(f"the {OOV_TOKEN} License", f"the {OOV_TOKEN} Public License 2.0"),
    f"the {OOV_TOKEN} License, Version 2.0",
)
_UNKNOWN_LICENCE_IDENTIFIERS = f"EPL-2.0 ISC BSL-1.0 {OOV_TOKEN} {OOV_TOKEN}-1.0"

# Format strings for licence grants, file header tags and negated grants.
_GRANTS = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This file is distributed under the terms of {}.",
    "The code is made available under {}.",
)
_TAGS = ("SPDX-License-Identifier: {}", "License: {}")
_DENIALS = (
    "This file is not released under {}.",
    "This work is not licensed under {}.",
    "It is not distributed under the terms of {}.",
    "Not available under {}.",
    "The code is no longer licensed under {}.",
    "It was never released under {}.",
    "This isn't licensed under {}.",
)

# Sentences that use licence vocabulary but neither declare nor deny a licence.
LOOKALIKES = (
    "You need a license to drive.",
    "The bar is licensed to sell wine.",
    "The prisoner was released under the terms of the treaty.",
    "The library is open to the general public free of charge.",
    "All seats are reserved.",
    "Any person has all of these rights.",
    "This work was published by MIT.",
    "The Apache server, version 2.4, is available.",
    "A gnu is a lesser known antelope.",
    "The source code of this project is distributed with the documentation.",
    "Mozilla released version 3.0 of the software.",
    "The House of Commons is in the public eye.",
    "Write to the foundation for permission to use the domain.",
    f"Copyright (c) 2020 {OOV_TOKEN} and contributors.",
    "See the file LICENSE for details, and do not remove this notice.",
    "It is provided as is, without warranty of any kind, including but not limited to fitness.",
    "You may use, copy, modify, merge, publish, distribute and sell it, subject to the conditions.",
    "Either version 3 of the License, or (at your option) any later version.",
)


def _render_statements(names: tuple[str, ...], identifiers: str) -> tuple[str, ...]:
    grants = (grant.format(name) for name in names for grant in _GRANTS)
    return *grants, *(
        tag.format(spdx_id) for spdx_id in identifiers.split() for tag in _TAGS
    )


# Notice templates, by family.
NOTICES = {
    family: (
        *_render_statements(NAMES.get(family, ()), IDENTIFIERS.get(family, "")),
        *clauses,
    )
    for family, clauses in CLAUSES.items()
}

# Sentences that resemble a template but name an unsupported licence or negate the grant.
HARD_NEGATIVES = (
    *_render_statements(_UNKNOWN_LICENCE_NAMES, _UNKNOWN_LICENCE_IDENTIFIERS),
    *(denial.format(name) for name in chain(*NAMES.values()) for denial in _DENIALS),
)
