SELECT id, 1 AS step, 'done' AS state, upper(left(pass_type, 1)) || substr(pass_type, 2) || ' Pass' AS type_label, CASE pass_type WHEN 'monthly' THEN '₹350' WHEN 'student' THEN '₹150' WHEN 'senior' THEN '₹175' WHEN 'daily' THEN '₹50' ELSE '₹350' END AS amount_label, CASE WHEN payment_method = 'upi_autopay' THEN 'UPI Autopay' ELSE 'UPI One-time' END AS payment_label FROM epasses UNION ALL SELECT id, 2, CASE WHEN status IN ('active', 'rejected') THEN 'done' WHEN status = 'pending' THEN 'current' ELSE 'todo' END, upper(left(pass_type, 1)) || substr(pass_type, 2) || ' Pass' AS type_label, CASE pass_type WHEN 'monthly' THEN '₹350' WHEN 'student' THEN '₹150' WHEN 'senior' THEN '₹175' WHEN 'daily' THEN '₹50' ELSE '₹350' END AS amount_label, CASE WHEN payment_method = 'upi_autopay' THEN 'UPI Autopay' ELSE 'UPI One-time' END AS payment_label FROM epasses UNION ALL SELECT id, 3, CASE WHEN status = 'active' THEN 'done' ELSE 'todo' END, upper(left(pass_type, 1)) || substr(pass_type, 2) || ' Pass' AS type_label, CASE pass_type WHEN 'monthly' THEN '₹350' WHEN 'student' THEN '₹150' WHEN 'senior' THEN '₹175' WHEN 'daily' THEN '₹50' ELSE '₹350' END AS amount_label, CASE WHEN payment_method = 'upi_autopay' THEN 'UPI Autopay' ELSE 'UPI One-time' END AS payment_label FROM epasses
