"""Texts of common licences and one-line licence notices, by SPDX identifier.

The texts are those of https://spdx.org/licenses/, without copyright lines. Long ones
are files in ``licence_files``, named by identifier.
"""

import re
from importlib.resources import files

_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so"
)
_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.\n"
)
_BSD_END = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_ISC_END = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE."
)

TEXTS = [
    ("MIT", f"MIT License\n\n{_PERMISSION}, subject to the following conditions:\n\nThe above copyright notice and this "
            f"permission notice shall be included in all copies or substantial portions of the Software.\n\n{_AS_IS}"),
    ("MIT-0", f"MIT No Attribution\n\n{_PERMISSION}.\n\n{_AS_IS}"),
    ("BSD-2-Clause", f"{_BSD_START}\n{_BSD_END}"),
    ("BSD-3-Clause", f"{_BSD_START}3. Neither the name of the copyright holder nor the names of its contributors may be used "
                     "to endorse or promote products derived from this software without specific prior written permission."
                     f"\n\n{_BSD_END}"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies.\n\n" + _ISC_END),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted.\n\n" + _ISC_END),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software.\n\nPermission is granted to anyone to use this "
             "software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject "
             "to the following restrictions:\n1. The origin of this software must not be misrepresented; you must not claim "
             "that you wrote the original software. If you use this software in a product, an acknowledgment in the product "
             "documentation would be appreciated but is not required.\n2. Altered source versions must be plainly marked as "
             "such, and must not be misrepresented as being the original software.\n3. This notice may not be removed or "
             "altered from any source distribution."),
]

#: What notices call each licence.
NAMES = {
    "MIT": ["MIT", "MIT License", "Expat License"],
    "Apache-2.0": ["Apache 2.0", "Apache License 2.0", "Apache License, Version 2.0", "Apache-2.0 License", "Apache 2"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD License", "BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD License", "BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["MPL 2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "GPL-2.0-only": ["GPL v2", "GPLv2", "GPL 2.0", "GNU GPL v2", "GNU General Public License, version 2", "GNU General Public License v2.0"],
    "GPL-3.0-only": ["GPL v3", "GPLv3", "GPL 3.0", "GNU GPL v3", "GNU General Public License, version 3", "GNU General Public License v3.0"],
    "LGPL-3.0-only": ["LGPL v3", "LGPLv3", "GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0"],
    "AGPL-3.0-only": ["AGPL v3", "AGPLv3", "GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
#: How a line says that something is under a licence: who, then how.
SUBJECTS = ["", *[f"{this} {thing} is " for this in ("This", "The") for thing in
                  ("project", "software", "work", "code", "library", "program", "file", "document")]]
VERBS = ["licensed under", "released under", "distributed under", "available under", "published under", "made available under"]
FORMS = ["{}", "the {}", "a {}", "the terms of the {}", 'the {} (the "License")', "the {} - see the LICENSE file for details",
         "the {} - see the [LICENSE](LICENSE) file for details", "the {} - see the [LICENSE.md](LICENSE.md) file for details"]


def notices() -> list[tuple[str, str]]:
    """(licence, line) for every usual way to name a licence in one line."""
    stated = [(licence, f"{subject}{verb} {form.format(name)}") for licence, names in NAMES.items() for name in names
              for subject in SUBJECTS for verb in VERBS for form in FORMS]
    marked = [(licence, f"{label}: {name}") for licence, names in NAMES.items()
              for name in [licence, licence.removesuffix("-only"), *names] for label in ("SPDX-License-Identifier", "License")]
    later = [(licence, f"SPDX-License-Identifier: {licence.removesuffix('only')}or-later") for licence in NAMES if licence.endswith("-only")]
    return stated + marked + [(licence.replace("-only", "-or-later"), line) for licence, line in later]


def long_texts() -> list[tuple[str, str]]:
    """The licences in ``licence_files``, each also without the advice that follows its terms."""
    found = []
    for file in sorted(files("featurelab.llm").joinpath("licence_files").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        end = re.search(r"^\s*END OF TERMS AND CONDITIONS.*$", text, re.MULTILINE)
        found += [(name, text)] + ([(name, text[:end.end()]), (name, text[:end.start()])] if end else [])
    return found
