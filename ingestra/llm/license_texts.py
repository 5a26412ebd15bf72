"""The wordings by which texts state common licences, under their SPDX identifiers.

Phrases in square brackets tell a licence from its relatives; a text must have them
word for word.
"""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the [GNU {0} License] as published
by the Free Software Foundation, either [version {1} of the License]"""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {0}[THIS SOFTWARE IS PROVIDED] BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"""

WORDINGS = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ),
    "MIT": (
        "Released under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. [THE
SOFTWARE IS PROVIDED] "AS IS", WITHOUT WARRANTY OF ANY KIND""",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        _GNU.format("General Public", "3"),
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        _GNU.format("General Public", "2"),
    ),
    "LGPL-3.0": (_GNU.format("Lesser General Public", "3"),),
    "LGPL-2.1": (_GNU.format("Lesser General Public", "2.1"),),
    "AGPL-3.0": (_GNU.format("Affero General Public", "3"),),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "BSD-3-Clause": (
        _BSD.format("""Neither the name of the copyright holder nor the names of its contributors [may be used to endorse or
promote products] derived from this software without specific prior written permission. """),
    ),
    "BSD-2-Clause": (_BSD.format(""),),
    "MPL-2.0": (
        """This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
}
