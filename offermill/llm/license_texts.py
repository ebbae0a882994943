"""Reference licence texts, used as classifier training data and for template matching."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseFamily:
    """The ``names`` a licence is cited by, and sentences from its standard ``notices``."""

    names: tuple[str, ...] = ()
    notices: tuple[str, ...] = ()


def _gnu(title: str, acronym: str, versions: tuple[str, ...]) -> LicenseFamily:
    names = [title, acronym, f"GNU {acronym}"]
    for version in versions:
        short_version = version.removesuffix(".0")
        names += (
            f"{title}, version {short_version}",
            f"{acronym}v{short_version}",
            f"{acronym}-{version}-or-later",
        )
    notices = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
        f"You should have received a copy of the {title} along with this program.",
    )
    return LicenseFamily(tuple(names), notices)


def _creative_commons(*variants: tuple[str, str]) -> LicenseFamily:
    names = []
    for code, title in variants:
        names += (
            f"CC {code}",
            f"CC {code} 3.0",
            f"CC {code} 4.0",
            f"creativecommons.org/licenses/{code}/4.0",
        )
        names += (
            f"Creative Commons {title}",
            f"Creative Commons {title} 4.0 International License",
        )
    return LicenseFamily(tuple(names))


FAMILIES = {
    "agpl": _gnu("GNU Affero General Public License", "AGPL", ("3.0",)),
    "apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache-2.0",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under the License is "
            'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        ),
    ),
    "bsd": LicenseFamily(
        (
            "BSD License",
            "BSD 3-Clause License",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and "
            "the following disclaimer.",
        ),
    ),
    "cc-by": _creative_commons(("BY", "Attribution")),
    "cc-by-nc": _creative_commons(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "cc-by-nd": _creative_commons(("BY-ND", "Attribution-NoDerivatives")),
    "cc-by-sa": _creative_commons(("BY-SA", "Attribution-ShareAlike")),
    "gpl": _gnu("GNU General Public License", "GPL", ("2.0", "3.0")),
    "isc": LicenseFamily(
        ("ISC License", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies.",
        ),
    ),
    "lgpl": _gnu("GNU Lesser General Public License", "LGPL", ("2.1", "3.0")),
    "mit": LicenseFamily(
        ("MIT License", "MIT", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction.',
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    "mpl": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
            "MPL was not distributed with this file, You can obtain one.",
        ),
    ),
    "proprietary": LicenseFamily(
        notices=(
            "All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
        )
    ),
    "public-domain": LicenseFamily(
        (
            "CC0",
            "CC0 1.0 Universal",
            "Unlicense",
            "Creative Commons Zero",
            "Public Domain Dedication",
        ),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work has been dedicated to the public domain.",
        ),
    ),
}

# Sentence templates that grant the licence named in the placeholder.
GRANTS = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Released under the {}.",
    "Published under {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}; see the LICENSE file for details.",
    "This software is made available under the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "Except where otherwise noted, content on this site is covered by the {}.",
    "You may copy and share it according to the {}.",
)

# Sentence templates stating that the named licence does not apply.
DENIALS = (
    "This is not licensed under the {}.",
    "These files are no longer available under the {}.",
    "It was never released under {}.",
    "The images aren't covered by the {}.",
    "You may not distribute it under the terms of the {}.",
)

# Licences outside the known families, used as examples of unknown licences.
OTHER_LICENSES = (
    "Academic Free License 3.0",
    "Apple Public Source License",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Business Source License 1.1",
    "Common Development and Distribution License",
    "Common Public License",
    "Eclipse Public License 2.0",
    "Educational Community License, Version 2.0",
    "European Union Public License",
    "Free Art License",
    "GNU Free Documentation License",
    "LaTeX Project Public License, version 1.3",
    "Microsoft Public License",
    "Open Database License",
    "Open Government License, version 3.0",
    "Open Software License 3.0",
    "PHP License",
    "Python Software Foundation License",
    "Server Side Public License",
    "SIL Open Font License",
    "zlib License",
)

# Sentences that use licence vocabulary but are not licence statements.
HARD_NEGATIVE_EXAMPLES = (
    "She studied physics at MIT and now teaches there.",
    "The MIT campus is open to the general public on Sundays.",
    "Wir fahren mit dem Zug und mit der Bahn.",
    "The Apache lived in the south west, under harsh conditions.",
    "Restart the Apache server after you install version 2.0 of the program.",
    "You need a driving license to rent a car.",
    "They applied for a marriage license and paid for it in cash.",
    "The pilot lost her license after the accident.",
    "A license plate was found by the road.",
    "The bank's license expires at the end of the year.",
    "He took some poetic license with the facts.",
    "The restaurant is licensed to sell wine.",
    "The prisoner was released under the terms of an amnesty.",
    "The album was released under another name in 1984.",
    "The gnu is an antelope of the open plains.",
    "All seats are reserved, and human rights are the subject of the talk.",
    "Creative people gather on the commons.",
    "The game was won by NC State, and the next by ND and then by SA.",
    "The motor has 250 cc by design.",
    "This work is hard, and the software is free of charge.",
    "Permission to land was granted without any delay.",
    "The source of the river is on public land.",
)
