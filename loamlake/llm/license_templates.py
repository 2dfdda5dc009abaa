"""Templates for common licence statements."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence's SPDX identifier and one wording to match against."""

    license: str
    wording: str


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Prefixes and licence names that are combined into one-line notices.
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "published under",
)
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": [
        "the GNU General Public License, version 2",
        "the GNU GPL, version 2",
        "the GPLv2",
    ],
    "GPL-3.0": [
        "the GNU General Public License, version 3",
        "the GNU GPL, version 3",
        "the GPLv3",
    ],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the LGPLv2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    "CC0-1.0": ["CC0 1.0"],
    "Unlicense": ["the Unlicense"],
}

# The Creative Commons licences, their versions, and the full names of their conditions.
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "3.0", "4.0")
_CC_CONDITIONS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}

# Canonical URLs for licences that are often cited by URL alone.
_LICENSE_URLS = {
    "Apache-2.0": "apache.org/licenses/LICENSE-2.0",
    "MIT": "opensource.org/licenses/MIT",
    "CC0-1.0": "creativecommons.org/publicdomain/zero/1.0",
}
_CC_URL_TEMPLATE = "creativecommons.org/licenses/{code}/{version}"

# "All rights reserved" in French, German and Spanish.
_RIGHTS_RESERVED_NOTICES = (
    "Tous droits réservés.",
    "Alle Rechte vorbehalten.",
    "Todos los derechos reservados.",
)

# Official grant clauses of licences that are quoted in full.
_GNU_GRANT = (
    "you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the "
    "Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_PASSAGES = {
    ALL_RIGHTS_RESERVED: "All rights reserved.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ),
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": (
        f"{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0-or-later": _GNU_GRANT.format(kind="General", version="2"),
    "GPL-3.0-or-later": _GNU_GRANT.format(kind="General", version="3"),
    "LGPL-2.1-or-later": _GNU_GRANT.format(kind="Lesser General", version="2.1"),
    "LGPL-3.0-or-later": _GNU_GRANT.format(kind="Lesser General", version="3"),
    "AGPL-3.0-or-later": _GNU_GRANT.format(kind="Affero General", version="3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def standard_templates() -> list[Template]:
    """Return templates for the one-line notices, SPDX tags, URLs and grant clauses of widely used licences."""
    urls = dict(_LICENSE_URLS)
    names = _LICENSE_NAMES | {
        f"{spdx_id}-or-later": [f"{name} or later" for name in _LICENSE_NAMES[spdx_id]]
        for spdx_id in _LICENSE_NAMES
        if "GPL" in spdx_id
    }
    for code in _CC_VARIANTS:
        full_name = "-".join(_CC_CONDITIONS[condition] for condition in code.split("-"))
        for version in _CC_VERSIONS:
            names[f"CC-{code}-{version}"] = [
                f"CC {code} {version}",
                f"a Creative Commons {full_name} {version}",
            ]
            urls[f"CC-{code}-{version}"] = _CC_URL_TEMPLATE.format(
                code=code.lower(), version=version
            )
    notices = [
        Template(spdx_id, f"{prefix} {name}")
        for spdx_id in names
        for name in names[spdx_id]
        for prefix in _NOTICE_PREFIXES
    ]
    tags = [
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in names | _PASSAGES
    ]
    rights_reserved = [
        Template(ALL_RIGHTS_RESERVED, wording) for wording in _RIGHTS_RESERVED_NOTICES
    ]
    return [
        *notices,
        *tags,
        *rights_reserved,
        *map(Template._make, [*urls.items(), *_PASSAGES.items()]),
    ]
