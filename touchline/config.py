"""Business constants shared by every job; each is also a parameter where it is used."""

# Media whose visits count as paid traffic, matched exactly (case and spaces matter).
PAID_MEDIA = ("cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social")

# CRM status ids: a won (paid) lead and a lost lead.  Other ids are open leads.
WON_STATUS = 142
LOST_STATUS = 143

# The ad-platform spend exports, in the order they are pooled.
AD_FEEDS = ("ya_ads", "vk_ads")

# UTM triple as named in the ad feeds and in the visit log.
UTM = ("utm_source", "utm_medium", "utm_campaign")
VISIT_UTM = ("source", "medium", "campaign")

# Columns of a lead carried into attribution marts.
LEAD_FIELDS = ("lead_id", "created_at", "amount", "closing_reason", "status_id")
