"""Constants and message layouts for the FIX dialect used in the session logs."""

BEGIN_STRING = "8=FIX4.4|"
TRAILER = "10=000|"

# Message type codes (tag 35), and the names used for the first three in the decoded table.
NEW_ORDER = "D"
FILL = "8"
REJECT = "j"
REPLACE = "G"
CANCEL = "F"
LOGOUT = "5"
TYPE_NAMES = {NEW_ORDER: "NewOrderSingle", FILL: "Execution", REJECT: "BusinessReject"}

REPLY_TYPES = (FILL, REJECT)
ORDER_AND_REPLY_TYPES = (NEW_ORDER, FILL, REJECT)

# Tags in the common header and in each message body, in wire order.
HEADER_TAGS = (35, 34, 49, 56, 52)
BODY_TAGS = {
    NEW_ORDER: (11, 38, 40, 44, 54, 55, 59, 58, 60),
    FILL: (37, 41, 17, 39, 150, 151, 14, 32, 6, 31, 38, 40, 44, 54, 55, 59, 58, 60),
    REJECT: (37, 41, 38, 40, 44, 54, 55, 59, 45, 372, 380, 58, 60),
}

# Constant tag values: every order is a day limit order, and there are no partial fills.
FIXED_VALUES = {
    NEW_ORDER: {40: "2", 59: "0", 58: "NewOrderSingle"},
    FILL: {39: "2", 150: "F", 151: "0", 40: "2", 59: "0", 58: "ExecReportFilled"},
    REJECT: {40: "2", 59: "0", 372: "D", 380: "0", 58: "BusinessReject"},
}

# Per-message overhead in traffic reports: a microsecond timestamp, a space and a newline.
MESSAGE_OVERHEAD = 28
