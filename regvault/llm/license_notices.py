"""Standard licence notices, plus similarly worded negative examples."""

UNKNOWN = "unknown"

# Names used in notices for each licence family.
_LICENSE_NAMES = {
    "apache": [
        "Apache License, Version 2.0",
        "Apache 2.0 license",
        "Apache Software License",
    ],
    "mit": ["MIT License", "Expat License"],
    "bsd": [
        "BSD License",
        "BSD 3-Clause License",
        "BSD-style license",
        "Simplified BSD License",
    ],
    "gpl": ["GNU General Public License", "GNU GPL", "GPL license", "GPLv2", "GPLv3"],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL", "LGPL license", "LGPLv3"],
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL license", "AGPLv3"],
    "gfdl": ["GNU Free Documentation License", "GNU FDL", "GFDL license"],
    "mpl": ["Mozilla Public License", "MPL 2.0 license"],
    "cc-by": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike License", "CC BY-SA 4.0"],
    "cc-by-nd": ["Creative Commons Attribution-NoDerivatives License", "CC BY-ND 4.0"],
    "cc-by-nc": [
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
    ],
    "public-domain": [
        "CC0 1.0 Universal Public Domain Dedication",
        "CC0 license",
        "Unlicense",
    ],
    UNKNOWN: [
        "Artistic License",
        "Boost Software License",
        "Eclipse Public License",
        "Open Font License, Version 1.1",
        "Open Government Licence",
        "same license",
    ],
}

# Sentence templates that grant the named licence.
_GRANT_TEMPLATES = [
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}, version 3 or later.",
    "The content is available under the {}.",
    "Distributed under the terms of the {}.",
]

# Sentence templates stating that the named licence does not apply.
_NEGATED_TEMPLATES = [
    "This work is not licensed under the {}.",
    "Not released under the {}.",
]

# These also appear in open licence headers, so any licence stated alongside them takes precedence.
RIGHTS_RESERVED_NOTICES = [
    "All rights reserved.",
    "Copyright 2020. All rights reserved.",
]

# Excerpts from licence texts, and notices that do not follow the templates.
_LICENSE_EXCERPTS = {
    "apache": [
        "You may not use this file except in compliance with the License. You may obtain a copy of "
        "the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Library General Public License as published by the Free Software Foundation",
        "This version of the GNU Lesser General Public License incorporates the terms and "
        "conditions of version 3 of the GNU General Public License, supplemented by the additional "
        "permissions listed below.",
    ],
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "gfdl": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License, Version 1.3 or any later version published by the "
        "Free Software Foundation",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, "
        "abandons, and surrenders all of Affirmer's Copyright and Related Rights",
    ],
    "proprietary": [
        *RIGHTS_RESERVED_NOTICES,
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
    UNKNOWN: [
        "You need a driving license and a copy of your passport to rent a car.",
        "The restaurant is licensed to serve wine under certain conditions.",
        "They studied at MIT before the first version of their work was released.",
        "Wir fahren mit dem Zug und kommen mit allen an.",
        "The Apache server reads this file when the program starts.",
        "The library is open to the general public, free of charge.",
        "All seats are reserved, and no part of the hall is available.",
        "Human rights belong to all people.",
        "The gnu is a large antelope that is distributed over the plains.",
        "Creative writing is taught in the commons under the terms of the grant.",
        "Mozilla published the source code and documentation of the software.",
        "Permission to use the domain was granted by the foundation.",
        "Please cc the international office on any later notice.",
    ],
}

# Representative SPDX licence identifier for each family.
_SPDX_IDENTIFIERS = {
    "apache": "Apache-2.0",
    "mit": "MIT",
    "bsd": "BSD-3-Clause",
    "gpl": "GPL-3.0",
    "lgpl": "LGPL-3.0",
    "agpl": "AGPL-3.0",
    "mpl": "MPL-2.0",
    "public-domain": "CC0-1.0",
}


def standard_notices() -> list[tuple[str, str]]:
    """Return `(family, text)` pairs, used both as training examples and as templates."""
    grants = [
        (family, template.format(name))
        for family, names in _LICENSE_NAMES.items()
        for name in names
        for template in _GRANT_TEMPLATES
    ]
    spdx_tags = [
        (family, f"SPDX-License-Identifier: {tag}")
        for family, tag in _SPDX_IDENTIFIERS.items()
    ]
    excerpts = [
        (family, text) for family, texts in _LICENSE_EXCERPTS.items() for text in texts
    ]
    negations = [
        (UNKNOWN, template.format(names[0]))
        for names in _LICENSE_NAMES.values()
        for template in _NEGATED_TEMPLATES
    ]
    return grants + spdx_tags + excerpts + negations
