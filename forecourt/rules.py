"""Business rules for each realm (line of business), keyed by realm id.

Downstream consumers depend on these parameter and column names, so they are preserved even where they
are misleading: the "tot" photo columns are means and "avg" time spent is a sum.
"""

# Label for rows whose realm has no parameter of the given kind. This is a literal string, not a null.
NO_PARAMETER = "NaN"

# Advertising: each realm's parameter name and mean photo count column.
AD_PARAMETERS = {
    1: "tot_posted_ad_pic_last3mon_per",
    2: "tot_posted_ad_5pic_last3mon_per",
    3: "tot_posted_ad_5pic_last3mon_per",
}
PHOTO_MEAN_COLUMNS = {
    1: "cycle_tot_posted_ad_pic_last",
    3: "truck_tot_posted_ad_pic_last",
    2: "rv_tot_posted_ad_pic_last",
}
# ANY_AD_REALM counts every recent ad. Other realms count only ads with more than FEW_PHOTOS photos.
ANY_AD_REALM = 1
FEW_PHOTOS = 5

# The portal activity and web traffic indicators each apply to a single realm.
ACTIVITY_REALM = 1
VISITS_PARAMETER = "total_days_visit_last3mon"
TIME_SPENT_PARAMETER = "avg_TimeSpent_60_90"
WEB_REALM = 2
CLICKS_PARAMETER = "clicks_dealer_website_60_90"

# Billing is low when it is strictly below the realm's threshold. Each realm has its own flag column.
BILLING_THRESHOLDS = {1: 500, 2: 350, 3: 270, 4: 325}
BILLING_PARAMETERS = {
    realm: f"last30_billing_{amount}" for realm, amount in BILLING_THRESHOLDS.items()
}

# Direction of change from the dealer's previous invoice.
UNCHANGED, DOWN, UP = "A", "D", "U"

# A payment is late if it is made more than GRACE_DAYS full days after its due date.
GRACE_DAYS = 30
ON_TIME = "on time"
PAYMENT_PARAMETERS = {
    1: "on_time_payments_1",
    3: "on_time_payments_2",
    4: "on_time_payments_3",
}
