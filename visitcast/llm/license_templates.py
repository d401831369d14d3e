"""Text templates for common public licenses and their standard notices, named by SPDX identifier where available."""

from itertools import product
from typing import NamedTuple


class Template(NamedTuple):
    """A license text or notice. Words in braces distinguish it from similar licenses and are required for a match."""

    license: str
    wording: str


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. The software is
provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of
merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright
holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise,
arising from, out of or in connection with the software or the use or other dealings in the software.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. The software is provided
"as is" and the author disclaims all warranties with regard to this software including all implied warranties of
merchantability and fitness. In no event shall the author be liable for any special, direct, indirect, or
consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of
contract, negligence or other tortious action, arising out of or in connection with the use or performance of this
software.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote}
products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
This software is provided by the copyright holders and contributors "as is" and any express or implied warranties,
including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are
disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental,
special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or
services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability,
whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use
of this software, even if advised of the possibility of such damage.
"""

_APACHE_HEADER = """
Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "as is" basis,
without warranties or conditions of any kind, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""

_UNLICENSE = """
This is free and {unencumbered} software released into the {public domain}. Anyone is free to copy, modify, publish,
use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""

# The title qualifier and version of each GNU license.
_GNU = {
    "GPL-2.0": ("", "{2}"),
    "GPL-3.0": ("", "{3}"),
    "LGPL-2.1": ("{Lesser}", "{2.1}"),
    "LGPL-3.0": ("{Lesser}", "{3}"),
    "AGPL-3.0": ("{Affero}", "{3}"),
}

# The Creative Commons terms, their six valid combinations, and the versions that offer all six.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Licenses that are also detected by the SPDX-License-Identifier tag in a source file.
_SPDX_IDS = (
    "MIT",
    "ISC",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "Apache-2.0",
    "MPL-2.0",
    "Unlicense",
    *_GNU,
)


def _build_gnu_templates(
    license_id: str, qualifier: str, version: str
) -> list[Template]:
    title = f"{{GNU}} {qualifier} General Public License"
    header = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {title} "
        f"as published by the Free Software Foundation, either version {version} of the License"
    )
    return [
        Template(license_id, header),
        Template(license_id, f"licensed under the {title}, version {version}"),
    ]


def _build_cc_templates(terms: str, version: str) -> list[Template]:
    full_name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
    notices = (
        f"{{CC {terms} {version}}}",
        f"licensed under {{CC {terms} {version}}}",
        f"{{Creative Commons {full_name} {version}}}",
        f"{{creativecommons.org/licenses/{terms}/{version}}}",
    )
    return [Template(f"CC-{terms}-{version}", notice) for notice in notices]


TEMPLATES = (
    Template("MIT", _MIT),
    Template("MIT", "released under the {MIT License}"),
    Template("ISC", _ISC),
    Template("ISC", "released under the {ISC License}"),
    Template("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template("BSD-2-Clause", "under the {BSD 2-Clause} License"),
    Template("BSD-3-Clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    Template("BSD-3-Clause", "under the {BSD 3-Clause} License"),
    Template("Apache-2.0", _APACHE_HEADER),
    Template("Apache-2.0", "licensed under the {Apache} License, Version {2.0}"),
    Template("Apache-2.0", "{Apache License}, Version {2.0}"),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}",
    ),
    Template("MPL-2.0", "{Mozilla Public License}, Version {2.0}"),
    Template("Unlicense", _UNLICENSE),
    Template("CC0-1.0", "{CC0 1.0}"),
    Template("All-Rights-Reserved", "{All rights reserved}"),
    *(
        template
        for license_id, variant in _GNU.items()
        for template in _build_gnu_templates(license_id, *variant)
    ),
    *(
        template
        for variant in product(_CC_VARIANTS, _CC_VERSIONS)
        for template in _build_cc_templates(*variant)
    ),
    *(
        Template(license_id, f"{{SPDX-License-Identifier: {license_id}}}")
        for license_id in _SPDX_IDS
    ),
)
