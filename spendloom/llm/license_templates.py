"""Grant and notice templates for common licenses, keyed by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text and the minimum fraction of its words that a document must contain to match."""

    license: str
    text: str
    min_coverage: float


# Short notices differ from each other, and from ordinary prose, by single words, so they must match in full.
_NOTICES = {
    "MIT": ("the MIT License", "licensed under MIT"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "ISC": ("the ISC License",),
    "MPL-2.0": (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "Mozilla Public License 2.0",
    ),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v. 2.0"),
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "GNU General Public License v2",
        "under the GPLv2",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "GNU General Public License v3",
        "under the GPLv3",
    ),
    "LGPL-2.1": (
        "GNU Lesser General Public License, version 2.1",
        "GNU Lesser General Public License v2.1",
    ),
    "LGPL-3.0": (
        "GNU Lesser General Public License, version 3",
        "GNU Lesser General Public License v3",
    ),
    "AGPL-3.0": (
        "GNU Affero General Public License, version 3",
        "GNU Affero General Public License v3",
    ),
    "CC0-1.0": ("CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""

_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
    applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
    WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
    governing permissions and limitations under the License."""

_GNU = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published
    by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""

# License grant passages. Projects reword them slightly, so matching most of their words is enough.
_GRANTS = {
    "MIT": _MIT,
    "ISC": _ISC,
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": _BSD + _BSD_THIRD_CLAUSE,
    "Apache-2.0": _APACHE,
    "GPL-2.0": _GNU.format("General", "2"),
    "GPL-3.0": _GNU.format("General", "3"),
    "LGPL-2.1": _GNU.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser General", "3"),
    "AGPL-3.0": _GNU.format("Affero General", "3"),
}


def _build_default_templates() -> tuple[LicenseTemplate, ...]:
    notices = _NOTICES | {
        f"CC-{terms}-{version}": (
            f"CC {terms} {version}",
            f"Creative Commons {name} {version}",
            f"creativecommons.org/licenses/{terms}/{version}",
        )
        for terms, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    }
    short_notices = [
        (name, text)
        for name, texts in notices.items()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ]
    return (
        *(LicenseTemplate(*notice, min_coverage=1.0) for notice in short_notices),
        *(LicenseTemplate(*grant, min_coverage=0.7) for grant in _GRANTS.items()),
    )


TEMPLATES = _build_default_templates()
