"""Text templates for common licences and licence notices, keyed by SPDX identifier where one exists."""

from __future__ import annotations

# A one-line notice is a prefix followed by a licence name.
_LICENSE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": (
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 2.0",
    ),
    "GPL-3.0": (
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 3.0",
    ),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-1.1": ("the Mozilla Public License, version 1.1",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    **{
        f"CC-{code}-{version}": (
            f"CC {code} {version}",
            f"a Creative Commons {terms} {version}",
        )
        for code, terms in _CREATIVE_COMMONS.items()
        for version in ("2.0", "3.0", "4.0")
    },
}

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License.
"""
_BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """\
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING
IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_GNU_GRANT = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_KINDS = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-1.0": ("General", "1"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}
ALL_RIGHTS_RESERVED = "all-rights-reserved"
# Full licence texts and file headers, each with the required phrases that distinguish it from other versions.
_LICENSE_TEXTS = {
    "Apache-2.0": (_APACHE_HEADER, "Apache License, Version 2.0"),
    "BSD-2-Clause": (_BSD_CLAUSES + _BSD_DISCLAIMER,),
    "BSD-3-Clause": (
        _BSD_CLAUSES + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
        "endorse or promote",
    ),
    "ISC": (_ISC_GRANT,),
    "MIT": (MIT,),
    "MPL-2.0": (_MPL_HEADER, "Mozilla Public License, version 2.0"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    ALL_RIGHTS_RESERVED: ("All rights reserved.",),
    **{
        spdx: (
            _GNU_GRANT.format(kind=kind, version=version),
            f"GNU {kind} Public License",
            f"version {version}",
        )
        for spdx, (kind, version) in _GNU_KINDS.items()
    },
}
# Long licences are identified by the title at the start of their text.
_LICENSE_TITLES = {
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "CC0-1.0": "Creative Commons Legal Code: CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License Version 1.1: 1. Definitions",
    "MPL-2.0": "Mozilla Public License Version 2.0: 1. Definitions",
}

# Each template is (licence, text, *required phrases). The first paragraph of a text is also a template, because it
# is often quoted alone. Titles are required in full; otherwise any mention of a licence would match as its text.
TEMPLATES = (
    *(
        (spdx, f"{prefix} {name}", prefix, name.removeprefix("the ").removeprefix("a "))
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _LICENSE_PREFIXES
    ),
    *(
        (spdx, *[f"SPDX-License-Identifier: {spdx}"] * 2)
        for spdx in _LICENSE_NAMES | _LICENSE_TITLES
    ),
    *((spdx, title, title) for spdx, title in _LICENSE_TITLES.items()),
    *((spdx, *text_and_phrases) for spdx, text_and_phrases in _LICENSE_TEXTS.items()),
    *(
        (spdx, text.partition("\n\n")[0], *phrases)
        for spdx, (text, *phrases) in _LICENSE_TEXTS.items()
        if "\n\n" in text
    ),
)
