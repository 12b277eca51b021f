"""Text templates for licence detection: names, common notices and well-known clauses."""

NO_LICENSE = "none"
UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

# Licence notice templates. The placeholder takes a licence name.
NOTICES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This project is made available under {}.",
    "Content is published under {} unless otherwise noted.",
    "Use of this source code is governed by {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Licence names as they appear in notices, by family.
NAMES = {
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "AGPL-3.0",
        "AGPLv3",
    ),
    "Apache": ("the Apache License, Version 2.0", "the Apache License", "Apache-2.0"),
    "BSD": ("the BSD License", "a BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": (
        "a Creative Commons Attribution 4.0 International License",
        "CC BY 3.0",
        "CC BY 4.0",
    ),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 3.0",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives",
        "CC BY-ND",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", "CC BY-SA", "CC BY-SA 4.0"),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "ISC": ("the ISC License", "ISC"),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "MIT": ("the MIT License", "an MIT-style license", "the Expat License", "MIT"),
    "MPL": (
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
        "MPL-2.0",
    ),
    "public-domain": (
        "CC0",
        "CC0 1.0 Universal",
        "Creative Commons Zero",
        "the Unlicense",
    ),
}

# Excerpts from the licence texts and their standard headers.
CLAUSES = {
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer.",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms"
        " of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file",
    ),
    PROPRIETARY: (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
}

# Licences outside the families above, plus generic names, used to train the unknown class.
OTHER_NAMES = (
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the Eclipse Public License",
    "the European Union Public Licence",
    "the GNU Free Documentation License",
    "the Open Government Licence, version 3",
    "a custom license",
    "the License",
    "the Public License, Version 2.0",
)

# Boilerplate that often accompanies a notice without changing its meaning.
PREAMBLES = (
    "Copyright (c) 2020 The Authors.",
    "Copyright 2019 Example Inc. All rights reserved.",
    "See the LICENSE file for details.",
)

# Hard negatives: ordinary sentences that use licence vocabulary.
MENTIONS = (
    "They studied at MIT before they moved to Berkeley.",
    "The Apache web server was restarted after version 2.0 was released.",
    "A driving license is required, and the general public may apply.",
    "The bill of rights was reserved for the next session of the Commons.",
    "The prisoner was released under supervision.",
    "All tables are reserved, and all guests have the same rights.",
    "This article compares the MIT License with the GNU GPL and the BSD family of systems.",
    "The software is distributed as source code and in binary form.",
    "This work is creative, and the project is free of charge.",
    "Permission to use the hall was granted by the foundation.",
    "The pub is licensed to sell beer under the terms of its lease.",
    "Send a copy by mail, with the manager in CC.",
)
