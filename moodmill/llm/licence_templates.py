"""Licence statement templates: the names of common licences and excerpts from their standard notices."""

# Licence names and SPDX identifiers by family.
LICENCE_NAMES = {
    "agpl": (
        "GNU Affero General Public License",
        "GNU AGPL",
        "AGPL",
        "AGPLv3",
        "AGPL-3.0",
    ),
    "apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "Apache Software License",
        "Apache-2.0",
    ),
    "bsd": ("BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
    "cc-by": (
        "Creative Commons Attribution",
        "Creative Commons Attribution 4.0 International",
        "CC BY",
        "CC-BY-4.0",
    ),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial",
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
    ),
    "cc-by-nd": (
        "Creative Commons Attribution-NoDerivatives",
        "CC BY-ND",
        "CC-BY-ND-4.0",
    ),
    "cc-by-sa": ("Creative Commons Attribution-ShareAlike", "CC BY-SA", "CC-BY-SA-4.0"),
    "gfdl": ("GNU Free Documentation License", "GFDL", "GFDL-1.3"),
    "gpl": (
        "GNU General Public License",
        "GNU GPL",
        "GPL",
        "GPLv2",
        "GPLv3",
        "GPL-2.0",
        "GPL-3.0",
    ),
    "isc": ("ISC License", "ISC"),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU LGPL",
        "LGPL",
        "LGPLv3",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "mit": ("MIT License", "MIT"),
    "mpl": ("Mozilla Public License", "MPL-2.0"),
    "proprietary": (),
    "public-domain": ("CC0", "CC0-1.0", "Unlicense"),
}

# Excerpts from standard licence notices by family.
NOTICES = {
    "apache": (
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
        "This work is in the public domain",
    ),
}

# Format strings that turn a licence name into a licence grant.
GRANT_PHRASES = (
    "under the {}",
    "under {}",
    "under a {}",
    "terms of the {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Text that commonly precedes or follows a licence statement.
STATEMENT_PREFIXES = (
    "",
    "Licensed",
    "Released",
    "Distributed",
    "This work is licensed",
    "This project is released",
    "The text is available",
    "Copyright (c) the authors.",
    "Use of this source code is governed",
)
STATEMENT_SUFFIXES = (
    "",
    "version 2",
    "version 3",
    "3.0",
    "4.0",
    "or any later version",
    "License",
    "see the LICENSE file",
)

# Sentences that use licence vocabulary but do not declare a licence.
HARD_NEGATIVES = (
    "She studied at MIT and later taught there.",
    "The Apache server was down, and an Apache helicopter flew over.",
    "You need a license to drive, and his was issued under the old rules.",
    "The park is open to the general public free of charge.",
    "All seats are reserved, and all citizens have equal rights.",
    "Send it by mail and cc the office.",
    "The gnu is a lesser known antelope.",
    "Version 2.0 of this software was released in May.",
    "The bar is licensed under the terms of the local law.",
    "Permission was granted to copy the documentation.",
    "The House of Commons praised the creative work.",
    "Mozilla released a new version for BSD.",
    "The domain name is public.",
    "See the LICENSE file for details.",
    "Copyright (c) the authors.",
)


def default_templates() -> dict[str, list[str]]:
    """Return each family's templates: its notices plus every combination of its names with `GRANT_PHRASES`."""
    return {
        family: [
            *NOTICES.get(family, ()),
            *(phrase.format(name) for name in names for phrase in GRANT_PHRASES),
        ]
        for family, names in LICENCE_NAMES.items()
    }
